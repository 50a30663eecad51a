, cells AS (
    SELECT person, channel_id, CAST(hour(time_eat) AS INTEGER) AS hour, count(*) AS n
    FROM v WHERE channel_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT c.person, c.channel_id, CAST(h.range AS INTEGER) AS hour FROM cells c CROSS JOIN range(24) h
)
SELECT g.person, g.channel_id, g.hour, coalesce(c.n, 0) AS plays
FROM grid g LEFT JOIN cells c USING (person, channel_id, hour)
