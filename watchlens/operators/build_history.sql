SELECT person, activity_hash, activity_type, header, title, title_url, channel_name, channel_url,
    "time", time_eat, video_id, category_id, video_thumbnail_url, channel_id, channel_image_url,
    channel_country, is_short, video_duration_seconds, content_type
FROM history
