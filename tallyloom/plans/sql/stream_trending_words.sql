WITH words AS (
    SELECT
        date_trunc('minute', received_at) AS minute_start,
        unnest(regexp_split_to_array(lower(line_text), '[ \t\n\v\f\r]')) AS word
    FROM chat_lines
)
SELECT
    minute_start,
    row_number() OVER (PARTITION BY minute_start ORDER BY count(*) DESC, word)::int AS place,
    word,
    count(*) AS word_count
FROM words
WHERE word != '' AND NOT list_contains($stop_words, word)
GROUP BY minute_start, word
QUALIFY place <= 5
