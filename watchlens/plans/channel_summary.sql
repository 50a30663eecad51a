, agg AS (
    SELECT person, channel_id,
        max(channel_name) AS channel_name, max(channel_image_url) AS channel_image_url,
        max(channel_country) AS channel_country, count(*) AS plays,
        count(DISTINCT video_id) AS unique_videos,
        count(DISTINCT CAST(time_eat AS DATE)) AS active_days,
        min(time_eat) AS first_watched, max(time_eat) AS last_watched,
        CAST(sum(video_duration_seconds) AS BIGINT) AS total_seconds,
        avg(video_duration_seconds) AS avg_seconds
    FROM v WHERE channel_id IS NOT NULL GROUP BY person, channel_id
)
SELECT *, CAST(plays AS DOUBLE) / nullif(unique_videos, 0) AS plays_per_video,
    CAST(greatest(1, round(date_diff('microsecond', first_watched, last_watched) / (365.25 * 86400 * 1000000))) AS INTEGER) AS span_years
FROM agg
