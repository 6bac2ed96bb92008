SELECT book_id, rating FROM book_ratings WHERE user_id = 53
