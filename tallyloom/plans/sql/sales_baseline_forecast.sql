WITH RECURSIVE points AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY series_id ORDER BY seq_no)::int AS point_no,
        (point_no - count(*) OVER (PARTITION BY series_id) * 8 // 10)::int AS horizon
    FROM monthly_sales
    WHERE sales IS NOT NULL AND regexp_full_match(sales_month, '\d{4}-(0[1-9]|1[0-2])')
), steps AS (
    SELECT series_id, 0 AS horizon, list(sales::bigint ORDER BY point_no) AS f
    FROM points
    WHERE horizon BETWEEN -12 AND 0
    GROUP BY series_id
    HAVING count(*) = 13
    UNION ALL
    SELECT series_id, horizon + 1, list_append(f[2:], f[-1] + f[-12] - f[-13])
    FROM steps
    JOIN points USING (series_id, horizon)
)
SELECT
    series_id,
    seq_no,
    horizon,
    sales_month,
    sales,
    f[-1] AS predicted,
    sqrt(avg((predicted - sales) ** 2) OVER (PARTITION BY series_id)) AS rmse
FROM points
JOIN steps USING (series_id, horizon)
WHERE horizon > 0
