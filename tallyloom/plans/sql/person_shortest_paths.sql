WITH edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), direct AS (
    FROM edges WHERE src = (SELECT src FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
)
SELECT
    direct.src AS from_id,
    onward.dst AS to_id,
    2 AS hops,
    direct.relation AS first_relation,
    onward.src AS via_id,
    onward.relation AS second_relation
FROM direct
JOIN edges onward ON onward.src = direct.dst
WHERE onward.dst != direct.src AND onward.dst NOT IN (SELECT dst FROM direct)
UNION ALL
SELECT src, dst, 1, relation, NULL, NULL FROM direct WHERE src != dst
