, marks AS (
    SELECT lower(regexp_replace(person, '^\s+|\s+$', '', 'g')) AS person,
        CASE WHEN regexp_full_match(state_value,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(state_value AS TIMESTAMPTZ) END AS bookmark
    FROM sync_state WHERE state_key = 'last_synced_time'
), timed AS (
    SELECT e.*,
        CASE WHEN regexp_full_match(time_text,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(time_text AS TIMESTAMPTZ) END AS t, m.bookmark
    FROM valid_entries e LEFT JOIN marks m ON m.person = e.person
)
SELECT src_file, src_pos, person, time_text FROM timed
WHERE time_text IS NOT NULL AND (bookmark IS NULL OR t IS NULL OR t > bookmark)
