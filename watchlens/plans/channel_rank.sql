, plays AS (
    SELECT person, channel_id, count(*) AS plays FROM v WHERE channel_id IS NOT NULL GROUP BY ALL
)
SELECT person, channel_id, plays,
    CAST(rank() OVER (PARTITION BY person ORDER BY plays DESC) AS INTEGER) AS rank,
    count(*) OVER (PARTITION BY person) AS channels
FROM plays
