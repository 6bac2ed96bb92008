WITH RECURSIVE edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), kin AS (
    SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM edges
    WHERE relation IN ('spouse', 'parent', 'sibling', 'cousin')
), reach AS (
    SELECT id, id AS smaller FROM people
    UNION
    SELECT dst, smaller FROM reach JOIN kin ON src = id WHERE smaller < dst
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT id, min(smaller) AS family_id FROM reach GROUP BY id)
