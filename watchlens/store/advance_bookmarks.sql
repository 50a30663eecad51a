, marks AS (
    SELECT lower(regexp_replace(person, '^\s+|\s+$', '', 'g')) AS person,
        timezone('UTC', CASE WHEN regexp_full_match(state_value,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(state_value AS TIMESTAMPTZ) END) AS bookmark
    FROM sync_state WHERE state_key = 'last_synced_time'
), latest AS (SELECT person, max("time") AS t FROM history GROUP BY person)
SELECT coalesce(l.person, m.person) AS person, coalesce(l.t, m.bookmark) AS last_synced_time
FROM latest l FULL OUTER JOIN marks m ON m.person = l.person
