WITH checked AS (
    SELECT
        file_name,
        line_no,
        string_split(line_text, ',') AS fields,
        CASE
            WHEN len(fields) != 12 THEN 'field_count'
            WHEN NOT list_bool_and([
                f = '' OR (regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS int) IS NOT NULL)
                FOR f IN fields[4:]
            ]) THEN 'bad_number'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN [nullif(f, '') FOR f IN fields] END AS sound
    FROM post_lines
    WHERE line_no != 1 AND trim(line_text, ' ') != ''
)
SELECT
    file_name,
    line_no,
    reject_reason,
    sound[1] AS status_id,
    sound[2] AS status_type,
    sound[3] AS status_published,
    sound[4]::int AS num_reactions,
    sound[5]::int AS num_comments,
    sound[6]::int AS num_shares,
    sound[7]::int AS num_likes,
    sound[8]::int AS num_loves,
    sound[9]::int AS num_wows,
    sound[10]::int AS num_hahas,
    sound[11]::int AS num_sads,
    sound[12]::int AS num_angrys
FROM checked
