SELECT person,
    count(video_id) AS watch_records,
    count(DISTINCT video_id) AS distinct_videos,
    count(DISTINCT video_id) FILTER (WHERE video_found) AS videos_resolved,
    count(DISTINCT channel_id) FILTER (WHERE video_found AND channel_found) AS channels_resolved,
    count(*) FILTER (WHERE video_found) AS records_enriched
FROM enriched GROUP BY person
