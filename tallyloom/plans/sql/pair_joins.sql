SELECT 'inner' AS join_type, id AS person_id, age, relation, true AS "matched"
FROM people JOIN relations ON id = dst
UNION ALL
SELECT 'left', id, age, relation, dst IS NOT NULL FROM people LEFT JOIN relations ON id = dst
UNION ALL
SELECT 'right', dst, age, relation, id IS NOT NULL FROM people RIGHT JOIN relations ON id = dst
