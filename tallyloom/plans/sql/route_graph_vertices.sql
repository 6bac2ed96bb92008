WITH edges AS (
    SELECT source_airport AS src, destination_airport AS dst
    FROM airline_routes
    WHERE src IS NOT NULL AND dst IS NOT NULL
)
SELECT
    airport,
    count(dst) AS out_degree,
    count(*) - count(dst) AS in_degree,
    count(DISTINCT dst) AS destination_count
FROM (SELECT src AS airport, dst FROM edges UNION ALL SELECT dst, NULL FROM edges)
GROUP BY airport
