, named AS (
    SELECT v.person, v.channel_id, coalesce((SELECT category_name FROM category_list c WHERE c.category_id = v.category_id), 'Uncategorized') AS category_name FROM v WHERE v.channel_id IS NOT NULL
), counts AS (
    SELECT person, channel_id, category_name, count(*) AS plays FROM named GROUP BY ALL
)
SELECT person, channel_id, CAST(row_number() OVER (PARTITION BY person, channel_id ORDER BY plays DESC, category_name ASC) AS INTEGER) AS rank,
    category_name, plays
FROM counts QUALIFY rank <= 6
