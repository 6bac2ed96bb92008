WITH latest AS (
    SELECT * FROM page_posts
    WHERE status_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY status_id)
)
SELECT
    status_type,
    row_number() OVER (PARTITION BY status_type ORDER BY num_reactions DESC, row_no)::int AS place,
    status_id,
    num_reactions
FROM latest
WHERE num_reactions IS NOT NULL
QUALIFY place <= 10
