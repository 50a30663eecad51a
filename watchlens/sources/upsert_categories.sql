, latest AS (
    SELECT category_id, arg_max(category_name, seq) AS new_name
    FROM category_updates
    WHERE category_name IS NOT NULL AND NOT regexp_full_match(category_name, '\s*')
    GROUP BY category_id
)
SELECT coalesce(c.category_id, l.category_id) AS category_id,
    coalesce(l.new_name, c.category_name) AS category_name
FROM category_list c FULL OUTER JOIN latest l ON l.category_id = c.category_id
