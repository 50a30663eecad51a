SELECT channel_id, country, image_url FROM channel_dim
