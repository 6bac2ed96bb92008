SELECT
    count(*) AS row_count,
    count(status_published) AS published_count,
    count(DISTINCT status_type) AS type_count,
    arg_min_null(status_published, row_no) AS first_published,
    arg_max_null(status_published, row_no) AS last_published,
    min(num_reactions) AS min_reactions,
    max(num_reactions) AS max_reactions,
    sum(num_reactions)::bigint AS sum_reactions,
    sum(DISTINCT num_reactions)::bigint AS sum_distinct_reactions,
    avg(num_reactions) AS avg_reactions,
    count(*) FILTER (num_reactions > 3000) AS popular_count
FROM page_posts
