WITH lines AS (
    SELECT
        file_name,
        line_no != 1 AND trim(line_text, ' ') != '' AS is_data,
        string_split(line_text, ',') AS fields,
        CASE WHEN is_data AND len(fields) = 12 AND list_bool_and([
            f = '' OR (regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS int) IS NOT NULL)
            FOR f IN fields[4:]
        ]) THEN nullif(fields[1], '') END AS post
    FROM post_lines
), dated AS (
    SELECT *, min(file_name) OVER (PARTITION BY post) AS first_file FROM lines
), files AS (
    SELECT
        file_name,
        row_number() OVER (ORDER BY file_name) AS batch_no,
        count(*) FILTER (is_data) AS data_lines,
        count(post) AS valid_lines,
        count(DISTINCT post) FILTER (first_file = file_name) AS new_posts,
        count(DISTINCT post) FILTER (first_file < file_name) AS known_posts
    FROM dated
    GROUP BY file_name
)
SELECT *, sum(new_posts) OVER (ORDER BY batch_no)::bigint AS total_posts FROM files
