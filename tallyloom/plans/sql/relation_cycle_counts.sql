WITH edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), pairs AS (
    SELECT DISTINCT src, dst FROM edges WHERE src != dst
), cycles AS (
    SELECT ab.src AS member
    FROM pairs ab
    JOIN pairs bc ON bc.src = ab.dst
    JOIN pairs ca ON ca.src = bc.dst AND ca.dst = ab.src
)
SELECT id, count(member) AS cycle_count FROM people LEFT JOIN cycles ON member = id GROUP BY id
