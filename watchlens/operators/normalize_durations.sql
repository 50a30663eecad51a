SELECT src_file, src_pos, video_duration_seconds FROM normalized
