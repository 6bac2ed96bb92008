WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS fans
    FROM (SELECT DISTINCT user_id, book_id FROM book_ratings WHERE rating >= 4)
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT user_id) FROM likes
)
SELECT
    a.book_id,
    b.book_id AS other_book_id,
    count(*) AS both_count,
    both_count / a.fans AS confidence,
    confidence / (b.fans / (FROM total)) AS lift
FROM likes a
JOIN likes b ON a.user_id = b.user_id AND a.book_id != b.book_id
GROUP BY a.book_id, b.book_id, a.fans, b.fans
HAVING 100 * both_count >= (FROM total) AND 10 * both_count >= a.fans
