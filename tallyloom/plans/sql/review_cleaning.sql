SELECT review_id, trim(review_text, ' ') AS review_text, trim(rating, ' ')[1]::int AS label
FROM rated_reviews
WHERE trim(review_text, ' ') != '' AND regexp_full_match(trim(rating, ' '), '\d(\.\d+)?')
