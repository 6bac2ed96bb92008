SELECT
    string_split(nullif(string_split(line_text, ',')[3], ''), ' ')[1] AS post_date,
    count(*) AS post_count
FROM post_lines
WHERE line_no != 1 AND trim(line_text, ' ') != ''
GROUP BY post_date
