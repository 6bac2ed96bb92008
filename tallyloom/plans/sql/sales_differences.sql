WITH points AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY series_id ORDER BY seq_no)::int AS point_no
    FROM monthly_sales
    WHERE sales IS NOT NULL AND regexp_full_match(sales_month, '\d{4}-(0[1-9]|1[0-2])')
)
SELECT
    series_id,
    seq_no,
    point_no,
    sales,
    sales::bigint - lag(sales, 1) OVER earlier AS diff_1,
    sales::bigint - lag(sales, 12) OVER earlier AS diff_12,
    diff_1 - lag(sales, 12) OVER earlier + lag(sales, 13) OVER earlier AS diff_both
FROM points
WINDOW earlier AS (PARTITION BY series_id ORDER BY seq_no)
