WITH cells AS (
    SELECT *, unnest(fields) AS text, generate_subscripts(fields, 1)::int AS column_position
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM post_lines)
), cell_values AS (
    SELECT *, regexp_full_match(text, '[+-]?\d+') AS whole
    FROM cells
    WHERE line_no != 1 AND text != '' AND trim(line_text, ' ') != ''
)
SELECT
    file_name,
    column_position,
    header.text AS column_name,
    count(v.text) AS value_count,
    CASE
        WHEN count(v.text) = 0 THEN 'string'
        WHEN bool_and(whole AND try_cast(v.text AS int) IS NOT NULL) THEN 'int'
        WHEN bool_and(whole AND try_cast(v.text AS bigint) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v.text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (FROM cells WHERE line_no = 1) header
LEFT JOIN cell_values v USING (file_name, column_position)
GROUP BY ALL
