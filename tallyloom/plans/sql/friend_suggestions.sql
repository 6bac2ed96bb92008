WITH edges AS (
    FROM relations WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), friends AS (
    FROM edges WHERE relation = 'friend' AND src != dst
), candidates AS (
    SELECT ab.src, bc.dst, count(DISTINCT ab.dst) AS via_count
    FROM friends ab JOIN friends bc ON bc.src = ab.dst AND bc.dst != ab.src
    GROUP BY ALL
)
SELECT
    src AS id,
    row_number() OVER (PARTITION BY src ORDER BY via_count DESC, dst)::int AS place,
    dst AS suggested_id,
    age AS suggested_age,
    via_count
FROM candidates
ANTI JOIN edges USING (src, dst)
JOIN people ON people.id = dst
QUALIFY place <= 5
