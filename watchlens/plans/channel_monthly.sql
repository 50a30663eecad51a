SELECT person, channel_id, strftime(time_eat, '%Y-%m') AS period, count(*) AS plays
FROM v WHERE channel_id IS NOT NULL GROUP BY ALL
