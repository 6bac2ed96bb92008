WITH posts AS (
    SELECT *, ('0x' || left(md5(row_no::varchar), 4))::int % 10 >= 7 AS is_test
    FROM page_posts
    WHERE num_reactions IS NOT NULL AND num_loves IS NOT NULL
), reactions AS (
    SELECT
        num_reactions,
        row_number() OVER (ORDER BY count(*) DESC, num_reactions::varchar) - 1 AS n
    FROM (FROM posts WHERE NOT is_test)
    GROUP BY num_reactions
), loves AS (
    SELECT num_loves, row_number() OVER (ORDER BY count(*) DESC, num_loves::varchar) - 1 AS n
    FROM (FROM posts WHERE NOT is_test)
    GROUP BY num_loves
), indexed AS (
    SELECT
        row_no,
        is_test,
        coalesce(reactions.n, (SELECT count(*) FROM reactions))::int AS x,
        coalesce(loves.n, (SELECT count(*) FROM loves))::int AS y
    FROM posts
    LEFT JOIN reactions USING (num_reactions)
    LEFT JOIN loves USING (num_loves)
), fit AS (
    SELECT
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        stddev_pop(x) AS sx,
        stddev_pop(y) AS sy,
        corr(x, y) AS r,
        CASE WHEN sx = 0 OR sy = 0 THEN 0
            ELSE sign(r) * greatest(abs(r) * sy - 0.24, 0) / (sx * (1 + 0.06 / sy))
        END AS slope
    FROM indexed
    WHERE NOT is_test
    HAVING count(*) > 0
), scored AS (
    SELECT row_no, x, y, mean_y + slope * (x - mean_x) AS prediction FROM indexed, fit WHERE is_test
)
SELECT
    row_no,
    x AS reactions_index,
    y AS loves_index,
    prediction,
    avg((prediction - y) ** 2) OVER () AS mse,
    1 - mse / nullif(var_pop(y) OVER (), 0) AS r2
FROM scored
