WITH bodies AS (
    SELECT review_id, regexp_replace(lower(trim(review_text, ' ')), '[ \t\n\v\f\r]+$', '') AS body
    FROM rated_reviews
    WHERE trim(review_text, ' ') != ''
)
SELECT
    review_id,
    if(body = '', [], regexp_split_to_array(body, '[ \t\n\v\f\r]')) AS review_words,
    [word FOR word IN review_words IF NOT list_contains($stop_words, word)] AS meaningful_words
FROM bodies
