SELECT person,
    coalesce(regexp_full_match(person, '[a-z0-9][a-z0-9-]{0,30}[a-z0-9]'), false) AS valid,
    count(DISTINCT person_raw) AS spellings,
    count(DISTINCT src_file) AS exports,
    count(*) AS entries
FROM entries GROUP BY person
