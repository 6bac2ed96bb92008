WITH RECURSIVE posts AS (
    SELECT *, ('0x' || left(md5(row_no::varchar), 4))::int % 10 >= 7 AS is_test
    FROM page_posts
    WHERE num_reactions IS NOT NULL AND num_loves IS NOT NULL
), reactions AS (
    SELECT
        num_reactions,
        row_number() OVER (ORDER BY count(*) DESC, num_reactions::varchar) - 1 AS n
    FROM posts
    GROUP BY num_reactions
), loves AS (
    SELECT num_loves, row_number() OVER (ORDER BY count(*) DESC, num_loves::varchar) - 1 AS n
    FROM posts
    GROUP BY num_loves
), indexed AS (
    SELECT row_no, is_test, reactions.n::int AS x, loves.n::int AS y
    FROM posts
    JOIN reactions USING (num_reactions)
    JOIN loves USING (num_loves)
), categories AS (
    SELECT x, count(*) AS size, sum(y) AS total FROM indexed WHERE NOT is_test GROUP BY x
), tree AS (
    SELECT []::int[] AS leaves
    UNION ALL
    SELECT list_append(leaves, x)
    FROM (
        SELECT
            *,
            sum(size) OVER () - size AS rest_size,
            sum(total) OVER () - total AS rest_total,
            (total * rest_size - rest_total * size) ** 2 / nullif(size * rest_size, 0) AS gain
        FROM tree, categories
        WHERE len(leaves) < 5 AND NOT list_contains(leaves, x)
    )
    WHERE gain > 0 AND x < (SELECT max(n) FROM reactions)
    QUALIFY row_number() OVER (ORDER BY gain DESC, x) = 1
), placed AS (
    SELECT *, if(x IN (SELECT unnest(leaves) FROM tree), x, -1) AS leaf FROM indexed
)
SELECT
    row_no,
    x AS reactions_index,
    y AS loves_index,
    prediction,
    1 - avg((prediction - y) ** 2) OVER () / nullif(var_pop(y) OVER (), 0) AS r2
FROM placed
JOIN (SELECT leaf, avg(y) AS prediction FROM placed WHERE NOT is_test GROUP BY leaf) USING (leaf)
WHERE is_test
