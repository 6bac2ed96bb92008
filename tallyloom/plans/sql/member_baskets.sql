SELECT
    member_number,
    list_sort(list(DISTINCT item_description)) AS basket,
    count(DISTINCT item_description)::int AS basket_size
FROM grocery_purchases
WHERE member_number IS NOT NULL AND item_description IS NOT NULL
GROUP BY member_number
