SELECT
    member_number,
    item_description,
    count(*) AS pair_count,
    sum(count(*)) OVER (PARTITION BY member_number)::bigint AS key_count
FROM grocery_purchases
GROUP BY member_number, item_description
