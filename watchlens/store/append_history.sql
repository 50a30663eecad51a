SELECT person, activity_hash, src_file, src_pos, "time", content_type FROM history
