SELECT src_file, src_pos, activity_type FROM normalized
