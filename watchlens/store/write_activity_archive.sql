SELECT person, src_file, src_pos, video_id, category_id, channel_id, channel_country, video_duration
FROM enriched
