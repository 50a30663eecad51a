SELECT src_file AS export_file, src_pos AS entry_pos, person_raw AS person, ['person'] AS reasons
FROM entries
WHERE NOT coalesce(regexp_full_match(person, '[a-z0-9][a-z0-9-]{0,30}[a-z0-9]'), false)
UNION ALL
SELECT src_file, src_pos, person_raw, reasons FROM checked WHERE len(reasons) > 0
