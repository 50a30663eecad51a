, counts AS (
    SELECT person, channel_id, video_id, count(*) AS plays, max(title) AS title,
        max(title_url) AS title_url, max(video_thumbnail_url) AS video_thumbnail_url,
        max(time_eat) AS last_watched
    FROM v WHERE channel_id IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL
)
SELECT person, channel_id,
    CAST(row_number() OVER (PARTITION BY person, channel_id ORDER BY plays DESC, last_watched DESC, video_id ASC) AS INTEGER) AS rank,
    video_id, plays, title, title_url, video_thumbnail_url, last_watched,
    regexp_replace(coalesce(title, ''), '(?i)^(Watched|Liked|Viewed|Searched for|Dismissed|Shared|Visited)[\t\n\v\f\r\x{85}\pZ]+', '') AS display_title
FROM counts QUALIFY rank <= 8
