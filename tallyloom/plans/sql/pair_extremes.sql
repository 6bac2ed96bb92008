SELECT
    first(status_type ORDER BY row_no) AS first_key,
    first(num_reactions ORDER BY row_no) AS first_value,
    min(status_type) AS min_key,
    first(num_reactions ORDER BY status_type, num_reactions) AS min_value,
    max(status_type) AS max_key,
    last(num_reactions ORDER BY status_type, num_reactions) AS max_value
FROM page_posts
WHERE status_type IS NOT NULL AND num_reactions IS NOT NULL
