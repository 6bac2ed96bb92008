WITH edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), focus AS (
    SELECT focus_id
    FROM (SELECT src AS focus_id FROM edges UNION ALL SELECT dst FROM edges WHERE src != dst)
    GROUP BY focus_id
    ORDER BY count(*) DESC, focus_id
    LIMIT 1
)
SELECT focus_id, src, dst, relation, count(*) OVER (PARTITION BY src, dst) AS pair_count
FROM edges
JOIN focus ON focus_id IN (src, dst)
