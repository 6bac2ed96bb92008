WITH reports AS (
    SELECT series_id, (sales_month || '-01')::date AS month_start, seq_no, sales
    FROM monthly_sales
    WHERE regexp_full_match(sales_month, '\d{4}-(0[1-9]|1[0-2])')
), calendar AS (
    SELECT series_id, unnest(generate_series(earliest, latest, to_months(1)))::date AS month_start
    FROM (
        SELECT series_id, min(month_start) AS earliest, max(month_start) AS latest
        FROM reports
        GROUP BY series_id
    )
)
SELECT series_id, month_start, count(seq_no) AS report_count, sum(sales)::bigint AS total_sales
FROM calendar
LEFT JOIN reports USING (series_id, month_start)
GROUP BY ALL
