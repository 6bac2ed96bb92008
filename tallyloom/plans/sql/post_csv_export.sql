SELECT * REPLACE (
    nullif(status_id, '') AS status_id,
    nullif(status_type, '') AS status_type,
    nullif(status_published, '') AS status_published
)
FROM page_posts
