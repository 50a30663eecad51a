, added AS (
    SELECT DISTINCT category_id FROM category_updates
    WHERE category_name IS NOT NULL AND NOT regexp_full_match(category_name, '\s*')
),
judged AS (
    SELECT c.*, f.landed_at, CASE WHEN c.category_id IN (SELECT category_id FROM added)
        THEN list_filter(c.reasons, lambda r: r <> 'category') ELSE c.reasons END AS still
    FROM checked c LEFT JOIN export_files f ON f.export_file = c.src_file
    WHERE len(c.reasons) > 0
),
numbered AS (
    SELECT j.*, h.person IS NOT NULL AS stored, row_number() OVER (
        PARTITION BY j.person, j.activity_hash, len(still) = 0
        ORDER BY j.landed_at NULLS LAST, j.src_file, j.src_pos) AS n
    FROM judged j LEFT JOIN history h ON h.person = j.person AND h.activity_hash = j.activity_hash
)
SELECT src_file AS export_file, src_pos AS entry_pos, person_raw AS person,
    CASE WHEN len(still) > 0 THEN 'refused' WHEN n = 1 AND NOT stored THEN 'inserted' ELSE 'repeat' END AS outcome,
    still AS reasons
FROM numbered
UNION ALL
SELECT src_file, src_pos, person_raw, 'refused', ['person'] FROM entries
WHERE NOT coalesce(regexp_full_match(person, '[a-z0-9][a-z0-9-]{0,30}[a-z0-9]'), false)
