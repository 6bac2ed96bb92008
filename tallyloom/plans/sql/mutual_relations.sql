WITH edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), pairs AS (
    SELECT src, dst, count(*) AS edge_count FROM edges GROUP BY ALL
)
SELECT ab.src AS a_id, ab.dst AS b_id, ab.edge_count AS a_to_b, ba.edge_count AS b_to_a
FROM pairs ab
JOIN pairs ba ON ab.src = ba.dst AND ab.dst = ba.src
WHERE ab.src < ab.dst
