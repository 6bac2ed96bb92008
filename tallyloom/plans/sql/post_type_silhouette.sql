WITH scaled AS (
    SELECT
        status_type,
        coalesce(num_sads / nullif(stddev_samp(num_sads) OVER (), 0), 0) AS x,
        coalesce(num_reactions / nullif(stddev_samp(num_reactions) OVER (), 0), 0) AS y
    FROM page_posts
    WHERE status_type IS NOT NULL AND num_sads IS NOT NULL AND num_reactions IS NOT NULL
), points AS (
    SELECT *, count(*) AS copies FROM scaled GROUP BY ALL
), distances AS (
    -- This states the definition, point against point. The query gets by with cluster centres.
    SELECT
        p.*,
        p.status_type = q.status_type AS own,
        sum(q.copies * ((p.x - q.x) ** 2 + (p.y - q.y) ** 2))
            / nullif(sum(q.copies) - own::int, 0) AS mean
    FROM points p, points q
    GROUP BY p.status_type, p.x, p.y, p.copies, q.status_type
), scores AS (
    SELECT
        status_type,
        copies,
        min(mean) FILTER (own) AS a,
        min(mean) FILTER (NOT own) AS b,
        CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
    FROM distances
    GROUP BY status_type, x, y, copies
)
SELECT
    status_type,
    sum(copies)::bigint AS point_count,
    sum(copies * score) / sum(copies) AS cluster_silhouette,
    sum(sum(copies * score)) OVER () / sum(sum(copies)) OVER () AS overall_silhouette
FROM scores
GROUP BY status_type
