SELECT person, activity_hash, category_id, channel_country FROM history
WHERE category_id = '10' AND channel_country IN ('KE', 'NG')
