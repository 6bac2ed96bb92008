SELECT row_number() OVER (ORDER BY book_id DESC, rating DESC) AS sort_position, book_id, rating
FROM book_ratings
WHERE book_id IS NOT NULL AND rating IS NOT NULL
