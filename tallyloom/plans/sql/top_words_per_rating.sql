WITH cleaned AS (
    SELECT review_id, trim(review_text, ' ') AS review_text, trim(rating, ' ')[1]::int AS label
    FROM rated_reviews
    WHERE trim(review_text, ' ') != '' AND regexp_full_match(trim(rating, ' '), '\d(\.\d+)?')
), words AS (
    SELECT *, unnest(regexp_split_to_array(lower(review_text), '[ \t\n\v\f\r]')) AS word
    FROM cleaned
)
SELECT
    label,
    row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word)::int AS place,
    word,
    count(*) AS occurrences,
    count(DISTINCT review_id) AS review_count
FROM words
WHERE word != '' AND NOT list_contains($stop_words, word)
GROUP BY label, word
QUALIFY place <= 20
