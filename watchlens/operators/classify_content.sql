SELECT src_file, src_pos, content_type, is_short FROM normalized
