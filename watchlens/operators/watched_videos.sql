SELECT person, activity_hash, time_eat, video_id, channel_id, channel_name, category_id,
    channel_country, video_duration_seconds
FROM v
