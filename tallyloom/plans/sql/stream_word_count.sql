SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(line_text, ' ')) AS word FROM chat_lines)
GROUP BY word
