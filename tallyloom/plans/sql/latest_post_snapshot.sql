SELECT *, count(*) OVER (PARTITION BY status_id) AS version_count
FROM page_posts
WHERE status_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY status_id)
