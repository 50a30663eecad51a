, named AS (SELECT * FROM v WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL),
asked AS (
    SELECT lower(name[1:1] || name[3:]) AS q FROM (
        SELECT channel_name AS name, count(*) AS n FROM named WHERE length(channel_name) >= 8
        GROUP BY channel_name ORDER BY n DESC, name LIMIT 1)
), judged AS (
    SELECT channel_name, (SELECT min(levenshtein(substr(lower(channel_name), s.place, length(q) + l.more), q))
        FROM range(1, length(channel_name) + 1) s(place), range(-1, 2) l(more)) AS edits
    FROM (SELECT DISTINCT channel_name FROM named), asked
)
SELECT person, channel_id, CAST(min(edits) AS INTEGER) AS edits, max(channel_name) AS channel_name,
    count(*) AS plays
FROM named JOIN judged USING (channel_name) WHERE edits <= 1 GROUP BY person, channel_id
