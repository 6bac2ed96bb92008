SELECT
    column_name,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(value)::bigint AS min_value,
    max(value)::bigint AS max_value,
    sum(value)::bigint AS value_sum,
    sum(DISTINCT value)::bigint AS distinct_sum,
    avg(value) AS mean,
    min(value::varchar) AS min_text,
    max(value::varchar) AS max_text
FROM page_posts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^num_')))
GROUP BY column_name
