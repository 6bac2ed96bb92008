SELECT
    row_number() OVER (ORDER BY count(*) DESC, src, dst)::int AS place,
    src,
    dst,
    count(*) AS edge_count
FROM relations
WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src, dst
QUALIFY place <= 5
