SELECT src_file, src_pos, person, video_id, category_id, video_thumbnail_url, channel_id,
    channel_image_url, channel_country, video_duration
FROM enriched
