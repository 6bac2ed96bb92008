WITH RECURSIVE bought AS (
    SELECT item_description, date_trunc('month', purchase_date)::date AS bought_in
    FROM grocery_purchases
    WHERE item_description IS NOT NULL AND purchase_date IS NOT NULL
), span AS (
    SELECT max(bought_in) AS latest FROM bought
    HAVING date_diff('month', min(bought_in), max(bought_in)) >= 12
), ages AS (
    SELECT item_description, latest, histogram(date_diff('month', bought_in, latest)) AS by_age
    FROM bought, span
    GROUP BY ALL
), steps AS (
    SELECT item_description, latest, 0 AS horizon,
        [coalesce(by_age[12 - slot], 0)::bigint FOR slot IN range(13)] AS f
    FROM ages
    UNION ALL
    SELECT item_description, latest, horizon + 1, list_append(f, f[-1] + f[-12] - f[-13])
    FROM steps
    WHERE horizon < 12
)
SELECT
    item_description,
    horizon,
    (latest + to_months(horizon))::date AS month_start,
    f[-1] AS predicted
FROM steps
WHERE horizon > 0
