, video_then AS (
    SELECT h.person, h.activity_hash, i.snippet, i.contentDetails
    FROM history h JOIN video_items i ON i.id = h.video_id
    QUALIFY row_number() OVER (PARTITION BY h.person, h.activity_hash ORDER BY
        i.fetched_at > h."time", CASE WHEN i.fetched_at <= h."time" THEN -epoch_us(i.fetched_at)
                                      ELSE epoch_us(i.fetched_at) END) = 1
), channel_then AS (
    SELECT h.person, h.activity_hash, i.snippet
    FROM history h JOIN video_then v USING (person, activity_hash)
    JOIN channel_items i ON i.id = v.snippet.channelId
    QUALIFY row_number() OVER (PARTITION BY h.person, h.activity_hash ORDER BY
        i.fetched_at > h."time", CASE WHEN i.fetched_at <= h."time" THEN -epoch_us(i.fetched_at)
                                      ELSE epoch_us(i.fetched_at) END) = 1
), known AS (
    SELECT h.person, h.activity_hash,
        v.snippet.categoryId AS category_id,
        coalesce(nullif(v.snippet.thumbnails.maxres.url, ''), nullif(v.snippet.thumbnails.high.url, ''),
                 nullif(v.snippet.thumbnails.medium.url, ''),
                 nullif(v.snippet.thumbnails."default".url, '')) AS video_thumbnail_url,
        v.snippet.channelId AS channel_id,
        coalesce(nullif(c.snippet.thumbnails.high.url, ''), nullif(c.snippet.thumbnails.medium.url, ''),
                 nullif(c.snippet.thumbnails."default".url, '')) AS channel_image_url,
        c.snippet.country AS channel_country,
        CASE WHEN regexp_full_match(v.contentDetails.duration, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?') THEN
            coalesce(try_cast(nullif(regexp_extract(v.contentDetails.duration, '^P(?:(\d+)D)?', 1), '') AS BIGINT), 0) * 86400
            + coalesce(try_cast(nullif(regexp_extract(v.contentDetails.duration, 'T(?:(\d+)H)', 1), '') AS BIGINT), 0) * 3600
            + coalesce(try_cast(nullif(regexp_extract(v.contentDetails.duration, 'T(?:\d+H)?(?:(\d+)M)', 1), '') AS BIGINT), 0) * 60
            + coalesce(try_cast(nullif(regexp_extract(v.contentDetails.duration, 'T(?:\d+H)?(?:\d+M)?(?:(\d+)S)', 1), '') AS BIGINT), 0)
        END AS video_duration_seconds
    FROM history h LEFT JOIN video_then v USING (person, activity_hash)
    LEFT JOIN channel_then c USING (person, activity_hash)
)
SELECT k.*, (k.category_id IS DISTINCT FROM h.category_id
    OR k.video_thumbnail_url IS DISTINCT FROM h.video_thumbnail_url
    OR k.channel_id IS DISTINCT FROM h.channel_id
    OR k.channel_image_url IS DISTINCT FROM h.channel_image_url
    OR k.channel_country IS DISTINCT FROM h.channel_country
    OR k.video_duration_seconds IS DISTINCT FROM h.video_duration_seconds) AS differs
FROM known k JOIN history h USING (person, activity_hash)
