SELECT src_file, src_pos, person, activity_hash FROM normalized
