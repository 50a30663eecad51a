,
marked AS (
    SELECT *, coalesce(epoch_us("time") - lag(epoch_us("time")) OVER w > 1800000000, true) AS opens
    FROM v WINDOW w AS (PARTITION BY person ORDER BY "time")
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY person ORDER BY "time") AS session FROM marked
)
SELECT person, min(time_eat) AS started_at, max(time_eat) AS ended_at, count(*) AS videos,
    count(DISTINCT channel_id) AS channels
FROM numbered GROUP BY person, session
