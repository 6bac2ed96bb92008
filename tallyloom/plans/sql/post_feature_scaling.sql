SELECT
    row_no,
    [
        coalesce(num_reactions / nullif(stddev_samp(num_reactions) OVER (), 0), 0),
        coalesce(num_comments / nullif(stddev_samp(num_comments) OVER (), 0), 0),
        coalesce(num_shares / nullif(stddev_samp(num_shares) OVER (), 0), 0),
        coalesce(num_likes / nullif(stddev_samp(num_likes) OVER (), 0), 0),
        coalesce(num_loves / nullif(stddev_samp(num_loves) OVER (), 0), 0),
        coalesce(num_wows / nullif(stddev_samp(num_wows) OVER (), 0), 0),
        coalesce(num_hahas / nullif(stddev_samp(num_hahas) OVER (), 0), 0),
        coalesce(num_sads / nullif(stddev_samp(num_sads) OVER (), 0), 0),
        coalesce(num_angrys / nullif(stddev_samp(num_angrys) OVER (), 0), 0)
    ] AS scaled_features
FROM (SELECT row_no, coalesce(COLUMNS('^num_'), 0) FROM page_posts)
