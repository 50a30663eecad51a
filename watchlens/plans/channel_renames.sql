, named AS (SELECT * FROM v WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL),
per_id AS (
    SELECT channel_id, list_sort(list_distinct(list(channel_name))) AS names,
        count(DISTINCT person) AS people, max(channel_name) AS last_name
    FROM named GROUP BY channel_id
)
SELECT p.channel_id, p.names, p.people,
    (SELECT min(n.time_eat) FROM named n WHERE n.channel_id = p.channel_id AND n.channel_name = p.last_name) AS first_seen_last_name
FROM per_id p WHERE len(p.names) >= 2
