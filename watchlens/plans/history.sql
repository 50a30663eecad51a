-- Reference SQL (DuckDB) for the history table, written from the table semantics and kept
-- apart from the Spark code. Each report's reference SQL follows this text and selects from
-- the named steps below: entries, tagged, enriched, normalized, checked, history, v.
WITH
entries AS (
    SELECT
        lower(regexp_replace(a.person, '^\s+|\s+$', '', 'g')) AS person,
        a.person AS person_raw,
        a.export_file AS src_file,
        a.entry_pos AS src_pos,
        a.header,
        a.title,
        a.titleUrl AS title_url,
        a."time" AS time_text,
        a.subtitles[1].name AS channel_name,
        a.subtitles[1].url AS channel_url,
        coalesce(len(list_filter(a.details, lambda d: d.name = 'From Google Ads')) > 0, false) AS is_ad,
        coalesce(list_contains(a.activityControls, 'YouTube watch history'), false) AS watch_control
    FROM activity_export a
),
valid_entries AS (
    SELECT * FROM entries
    WHERE coalesce(regexp_full_match(person, '[a-z0-9][a-z0-9-]{0,30}[a-z0-9]'), false)
),
tagged AS (
    SELECT *,
        CASE WHEN watch_control THEN nullif(regexp_extract(title_url,
            '(v=|/embed/|/v/|youtu\.be/|/shorts/)([A-Za-z0-9_-]{11})', 2), '') END AS video_id
    FROM valid_entries
),
video_dim AS (
    SELECT id AS video_id,
        arg_max_null(snippet, fetched_at).categoryId AS category_id,
        arg_max_null(snippet, fetched_at).channelId AS channel_id,
        arg_max_null(contentDetails, fetched_at).duration AS duration_text,
        coalesce(nullif(arg_max_null(snippet, fetched_at).thumbnails.maxres.url, ''),
                 nullif(arg_max_null(snippet, fetched_at).thumbnails.high.url, ''),
                 nullif(arg_max_null(snippet, fetched_at).thumbnails.medium.url, ''),
                 nullif(arg_max_null(snippet, fetched_at).thumbnails."default".url, '')) AS thumbnail_url
    FROM video_items GROUP BY id
),
channel_dim AS (
    SELECT id AS channel_id,
        arg_max_null(snippet, fetched_at).country AS country,
        coalesce(nullif(arg_max_null(snippet, fetched_at).thumbnails.high.url, ''),
                 nullif(arg_max_null(snippet, fetched_at).thumbnails.medium.url, ''),
                 nullif(arg_max_null(snippet, fetched_at).thumbnails."default".url, '')) AS image_url
    FROM channel_items GROUP BY id
),
enriched AS (
    SELECT t.*,
        vd.category_id,
        vd.thumbnail_url AS video_thumbnail_url,
        vd.channel_id,
        cd.image_url AS channel_image_url,
        cd.country AS channel_country,
        vd.duration_text AS video_duration,
        vd.video_id IS NOT NULL AS video_found,
        cd.channel_id IS NOT NULL AS channel_found
    FROM tagged t
    LEFT JOIN video_dim vd ON vd.video_id = t.video_id
    LEFT JOIN channel_dim cd ON cd.channel_id = vd.channel_id
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(time_text AS TIMESTAMPTZ) END AS time_tz,
        CASE WHEN regexp_full_match(video_duration, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?')
             THEN coalesce(try_cast(nullif(regexp_extract(video_duration, '^P(?:(\d+)D)?', 1), '') AS BIGINT), 0) * 86400
                + coalesce(try_cast(nullif(regexp_extract(video_duration, 'T(?:(\d+)H)', 1), '') AS BIGINT), 0) * 3600
                + coalesce(try_cast(nullif(regexp_extract(video_duration, 'T(?:\d+H)?(?:(\d+)M)', 1), '') AS BIGINT), 0) * 60
                + coalesce(try_cast(nullif(regexp_extract(video_duration, 'T(?:\d+H)?(?:\d+M)?(?:(\d+)S)', 1), '') AS BIGINT), 0)
        END AS video_duration_seconds
    FROM enriched
),
normalized AS (
    SELECT *,
        sha256(coalesce(time_text, '') || '|' || coalesce(title_url, '') || '|' || coalesce(title, '')) AS activity_hash,
        CASE WHEN title IS NULL OR title = '' THEN 'unknown'
             WHEN lower(split_part(title, ' ', 1)) = 'searched' THEN 'searched for'
             ELSE lower(split_part(title, ' ', 1)) END AS activity_type,
        CASE WHEN is_ad THEN 'ad'
             WHEN contains(coalesce(title_url, ''), '/post/') THEN 'post'
             WHEN contains(lower(coalesce(title, '')), '#shorts')
                  OR contains(coalesce(title_url, ''), '/shorts/') THEN 'short'
             WHEN contains(coalesce(title_url, ''), '/watch')
                  AND contains(coalesce(title_url, ''), 'v=') THEN 'video'
             ELSE 'other' END AS content_type,
        contains(lower(coalesce(title, '')), '#shorts') AS is_short,
        timezone('UTC', time_tz) AS "time",
        timezone('UTC', time_tz) + INTERVAL 3 HOUR AS time_eat
    FROM parsed
),
checked AS (
    SELECT n.*,
        list_filter([
            CASE WHEN n."time" IS NULL THEN 'time' END,
            CASE WHEN n.category_id IS NOT NULL
                      AND n.category_id NOT IN (SELECT category_id FROM category_list) THEN 'category' END,
            CASE WHEN n.video_duration_seconds > 2147483647 THEN 'duration' END
        ], lambda r: r IS NOT NULL) AS reasons
    FROM normalized n
),
passing AS (
    SELECT c.*, f.landed_at
    FROM checked c LEFT JOIN export_files f ON f.export_file = c.src_file
    WHERE len(c.reasons) = 0
),
history AS (
    SELECT person, activity_hash, activity_type, header, title, title_url, channel_name,
        channel_url, "time", time_eat, video_id, category_id, video_thumbnail_url, channel_id,
        channel_image_url, channel_country, is_short,
        CAST(video_duration_seconds AS INTEGER) AS video_duration_seconds, content_type,
        src_file, src_pos, landed_at
    FROM passing
    QUALIFY row_number() OVER (PARTITION BY person, activity_hash
                               ORDER BY landed_at NULLS LAST, src_file, src_pos) = 1
),
v AS (
    SELECT * FROM history WHERE activity_type = 'watched' AND content_type = 'video'
)
