WITH RECURSIVE bought AS (
    SELECT DISTINCT member_number, item_description AS item
    FROM grocery_purchases
    WHERE member_number IS NOT NULL AND item IS NOT NULL
), total AS (
    SELECT count(DISTINCT member_number) FROM bought
), holders AS (
    SELECT member_number, [item] AS itemset
    FROM bought
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (FROM total)
    UNION ALL
    SELECT member_number, list_append(itemset, item)
    FROM holders
    JOIN bought USING (member_number)
    WHERE item > itemset[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY itemset, item) >= (FROM total)
), itemsets AS (
    SELECT itemset, count(*) AS freq FROM holders GROUP BY itemset
), rules AS (
    SELECT
        given.itemset AS antecedent,
        consequent,
        whole.freq / given.freq AS confidence,
        confidence / (single.freq / (FROM total)) AS lift,
        whole.freq / (FROM total) AS support
    FROM (SELECT *, unnest(itemset) AS consequent FROM itemsets) whole
    JOIN itemsets given ON given.itemset = [item FOR item IN whole.itemset IF item != consequent]
    JOIN itemsets single ON single.itemset = [consequent]
    WHERE 10 * whole.freq >= given.freq
)
FROM rules
