WITH ratings AS (
    SELECT *, ('0x' || left(md5(user_id || ':' || book_id), 4))::int % 10 >= 8 AS is_test
    FROM book_ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL
), means AS (
    SELECT book_id, avg(rating) AS prediction FROM ratings WHERE NOT is_test GROUP BY book_id
)
SELECT
    count(prediction) AS scored_rows,
    count(*) - count(prediction) AS dropped_rows,
    avg((prediction - rating) ** 2) AS mse,
    sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(rating) FILTER (prediction IS NOT NULL), 0) AS r2
FROM ratings
LEFT JOIN means USING (book_id)
WHERE is_test
