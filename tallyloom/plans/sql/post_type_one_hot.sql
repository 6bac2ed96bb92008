WITH post_types AS (
    SELECT status_type, row_number() OVER (ORDER BY count(*) DESC, status_type::varchar) - 1 AS n
    FROM (FROM page_posts WHERE status_type IS NOT NULL)
    GROUP BY status_type
), widths AS (
    SELECT *, count(*) OVER () - 1 AS width FROM post_types
)
SELECT row_no, status_type, n::int AS type_index, [(i = n)::double FOR i IN range(width)] AS one_hot
FROM page_posts
JOIN widths USING (status_type)
