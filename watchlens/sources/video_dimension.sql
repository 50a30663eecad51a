SELECT video_id, category_id, channel_id, duration_text, thumbnail_url FROM video_dim
