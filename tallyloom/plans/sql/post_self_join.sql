SELECT
    l.row_no AS row_no_l,
    r.row_no AS row_no_r,
    status_id,
    l.status_type AS status_type_l,
    l.status_published AS status_published_l,
    l.num_reactions AS num_reactions_l,
    l.num_comments,
    r.status_type AS status_type_r,
    r.status_published AS status_published_r,
    r.num_reactions AS num_reactions_r,
    r.num_shares
FROM page_posts l
JOIN page_posts r USING (status_id)
