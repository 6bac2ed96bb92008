SELECT
    row_no,
    status_id,
    num_reactions AS reactions,
    row_number() OVER (ORDER BY num_reactions, row_no) AS sort_position
FROM page_posts
WHERE num_reactions > 3000
