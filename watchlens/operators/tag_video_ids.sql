SELECT src_file, src_pos, person, video_id FROM tagged
