WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY book_id) + 99) // 100 AS page_no
    FROM book_ratings
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
)
SELECT user_id, page_no, list(book_id ORDER BY book_id) AS book_ids FROM paged GROUP BY ALL
