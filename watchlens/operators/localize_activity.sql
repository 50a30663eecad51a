SELECT src_file, src_pos, "time", time_eat FROM normalized
