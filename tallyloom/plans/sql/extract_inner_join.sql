SELECT
    l.status_id AS status_id_l,
    l.status_type AS status_type_l,
    l.status_published AS status_published_l,
    l.num_reactions AS num_reactions_l,
    l.num_comments,
    r.status_id AS status_id_r,
    r.status_type AS status_type_r,
    r.status_published AS status_published_r,
    r.num_reactions AS num_reactions_r,
    r.num_shares
FROM (FROM post_extracts WHERE extract_name = 'comments') l
INNER JOIN (FROM post_extracts WHERE extract_name = 'shares') r ON l.status_id = r.status_id
