WITH latest AS (
    SELECT * FROM page_posts
    WHERE status_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY status_id)
)
SELECT
    split_part(status_id, '_', 1) AS page_id,
    CASE WHEN regexp_full_match(status_published, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN strftime(try_strptime(status_published, '%m/%d/%Y %H:%M'), '%Y-%m')
    END AS publish_month,
    count(*) AS post_count,
    count(DISTINCT status_type) AS type_count,
    sum(num_reactions)::bigint AS total_reactions,
    sum(num_comments)::bigint AS total_comments,
    sum(num_shares)::bigint AS total_shares,
    max(num_reactions) AS max_reactions,
    avg(num_reactions) AS avg_reactions
FROM latest
GROUP BY ALL
