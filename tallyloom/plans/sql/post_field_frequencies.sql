SELECT field_text, count(*) AS occurrences
FROM (SELECT unnest(string_split(line_text, ',')) AS field_text FROM post_lines)
GROUP BY field_text
