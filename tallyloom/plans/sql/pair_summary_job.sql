SELECT book_id, sum(rating)::bigint AS rating_sum, count(*) AS rating_count, count(*) AS saved_lines
FROM book_ratings
WHERE book_id IS NOT NULL AND rating IS NOT NULL
GROUP BY book_id
