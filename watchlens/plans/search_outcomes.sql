,
matched AS (
    SELECT s.person, s.activity_hash, s.time_eat AS searched_at, s.title, p.activity_hash AS watched_hash,
        p.video_id, p.channel_id, (epoch_us(p."time") - epoch_us(s."time")) / 1e6 AS wait_seconds
    FROM history s
    LEFT JOIN v p ON p.person = s.person AND p."time" > s."time"
        AND p."time" <= s."time" + INTERVAL 30 MINUTE
    WHERE s.activity_type = 'searched for'
    QUALIFY row_number() OVER (PARTITION BY s.person, s.activity_hash
                               ORDER BY p."time", p.activity_hash) = 1
)
SELECT person, activity_hash, searched_at,
    regexp_replace(title, '^(watched|liked|viewed|searched for|dismissed|shared|visited)[\s\x{A0}]+', '', 'i')
        AS search_text,
    watched_hash, video_id, channel_id, wait_seconds
FROM matched
