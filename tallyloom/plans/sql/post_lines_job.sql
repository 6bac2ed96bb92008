SELECT
    count(*) AS line_count,
    count(DISTINCT line_text) AS distinct_lines,
    count(*) FILTER (string_split(line_text, ',')[2] = 'link') AS link_lines,
    coalesce(sum(len(string_split(line_text, ','))), 0)::bigint AS field_count
FROM post_lines
