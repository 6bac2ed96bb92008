SELECT user_id, list(book_id ORDER BY book_id) AS book_ids, count(*) AS list_size
FROM book_ratings
WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id
