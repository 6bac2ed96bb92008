WITH words AS (
    SELECT
        time_bucket(INTERVAL 5 SECOND, sent_at, TIMESTAMP '1970-01-01') AS slot,
        unnest(string_split(line_text, ' ')) AS word
    FROM chat_lines
    WHERE sent_at >= received_at - INTERVAL 600 SECOND
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS word_count
FROM (SELECT unnest([slot, slot - INTERVAL 5 SECOND]) AS window_start, word FROM words)
GROUP BY ALL
