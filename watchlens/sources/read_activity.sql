SELECT person, src_file, src_pos, header, title, title_url, time_text, channel_name, channel_url,
    is_ad, watch_control
FROM valid_entries
