WITH RECURSIVE edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
),
-- The component of the best-connected person is found first, which keeps the closure small.
hub AS (
    SELECT src AS id
    FROM (SELECT src, count(*) AS leaving FROM edges GROUP BY src)
    JOIN (SELECT dst, count(*) AS entering FROM edges GROUP BY dst) ON src = dst
    ORDER BY least(leaving, entering) DESC, id
    LIMIT 1
), after_hub AS (
    FROM hub UNION SELECT dst FROM after_hub JOIN edges ON src = id
), before_hub AS (
    FROM hub UNION SELECT src FROM before_hub JOIN edges ON dst = id
), core AS (
    FROM after_hub WHERE id IN (FROM before_hub)
), reach AS (
    SELECT id, id AS other FROM people ANTI JOIN core USING (id)
    UNION
    SELECT id, dst FROM reach JOIN edges ON src = other WHERE dst NOT IN (FROM core)
), components AS (
    SELECT id, min(id) OVER () AS component_id FROM core
    UNION ALL
    SELECT there.id, min(there.other)
    FROM reach there
    JOIN reach back ON back.id = there.other AND back.other = there.id
    GROUP BY there.id
), shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges
    UNION ALL
    SELECT id, id, 0 FROM people
), ranks AS (
    SELECT 0 AS step, id, 1::double AS pagerank FROM people
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(pagerank * share)
    FROM ranks
    JOIN shares ON src = id
    WHERE step < 5
    GROUP BY step, dst
)
SELECT
    id,
    age,
    (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
    pagerank,
    pagerank / avg(pagerank) OVER () AS pagerank_scaled,
    component_id
FROM people
JOIN ranks USING (id)
JOIN components USING (id)
WHERE step = 5
