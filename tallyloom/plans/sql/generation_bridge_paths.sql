WITH edges AS (
    SELECT src, a.age AS src_age, dst, b.age AS dst_age, relation
    FROM relations JOIN people a ON a.id = src JOIN people b ON b.id = dst
), direct AS (
    FROM edges WHERE src_age < 25 AND dst_age >= 65
)
SELECT
    leaving.src AS from_id,
    leaving.src_age AS from_age,
    arriving.dst AS to_id,
    arriving.dst_age AS to_age,
    2 AS hops,
    leaving.relation AS first_relation,
    arriving.src AS via_id,
    arriving.src_age AS via_age,
    arriving.relation AS second_relation
FROM edges leaving
JOIN edges arriving ON arriving.src = leaving.dst
WHERE leaving.src_age < 25 AND arriving.dst_age >= 65 AND NOT EXISTS (FROM direct)
UNION ALL
SELECT src, src_age, dst, dst_age, 1, relation, NULL, NULL, NULL FROM direct
