WITH training AS (
    FROM page_posts
    WHERE num_reactions IS NOT NULL AND ('0x' || left(md5(row_no::varchar), 4))::int % 10 < 7
), reactions AS (
    SELECT
        num_reactions,
        row_number() OVER (ORDER BY count(*) DESC, num_reactions::varchar) - 1 AS n
    FROM training
    GROUP BY num_reactions
)
SELECT
    row_no,
    num_reactions,
    coalesce(n, (SELECT count(*) FROM reactions))::int AS reactions_index,
    n IS NULL AS unseen
FROM page_posts
LEFT JOIN reactions USING (num_reactions)
