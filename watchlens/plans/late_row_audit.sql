, per_export AS (
    SELECT n.person, n.src_file, max(n."time") AS max_time, any_value(f.landed_at) AS landed_at
    FROM normalized n LEFT JOIN export_files f ON f.export_file = n.src_file
    WHERE n."time" IS NOT NULL GROUP BY ALL
), keyed AS (
    SELECT h.person, h.activity_hash, h."time",
        (SELECT max(e.max_time) FROM per_export e WHERE e.person = h.person AND e.landed_at < h.landed_at) AS newest_before
    FROM history h
), marks AS (
    SELECT lower(regexp_replace(person, '^\s+|\s+$', '', 'g')) AS person,
        timezone('UTC', CASE WHEN regexp_full_match(state_value,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(state_value AS TIMESTAMPTZ) END) AS bookmark
    FROM sync_state WHERE state_key = 'last_synced_time'
)
SELECT k.person, count(*) AS late_keys,
    count(*) FILTER (WHERE k."time" <= m.bookmark) AS lost_keys,
    min(k."time") AS earliest_late, max(k."time") AS latest_late
FROM keyed k LEFT JOIN marks m USING (person)
WHERE k.newest_before > k."time"
GROUP BY k.person
