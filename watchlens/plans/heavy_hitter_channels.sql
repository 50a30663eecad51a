SELECT channel_id, count(*) AS plays_estimate FROM v WHERE channel_id IS NOT NULL GROUP BY channel_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM v)
