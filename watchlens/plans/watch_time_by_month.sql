,
months AS (
    SELECT person, 2024 AS year, month(time_eat) AS month,
        sum(video_duration_seconds)::BIGINT AS total_seconds, count(*) AS videos
    FROM v WHERE video_duration_seconds IS NOT NULL AND year(time_eat) = 2024
    GROUP BY person, month(time_eat)
),
means AS (
    SELECT *, ((20 * total_seconds + videos) // (2 * videos)) / 10.0 AS avg_seconds FROM months
)
SELECT person, year, month, total_seconds, avg_seconds, videos, total_seconds / 3600.0 AS total_hours,
    avg_seconds / 60.0 AS avg_minutes
FROM means
