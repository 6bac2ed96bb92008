WITH RECURSIVE edges AS (
    SELECT source_airport AS src, destination_airport AS dst
    FROM airline_routes
    WHERE src IS NOT NULL AND dst IS NOT NULL
), origin AS (
    SELECT src FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), reached(airport, hops) USING KEY (airport) AS (
    SELECT src, 0 FROM origin
    UNION ALL
    SELECT DISTINCT dst, hops + 1
    FROM reached
    JOIN edges ON src = airport
    WHERE dst NOT IN (SELECT airport FROM recurring.reached)
)
SELECT airport, (FROM origin) AS start_airport, hops
FROM (SELECT DISTINCT unnest([src, dst]) AS airport FROM edges)
LEFT JOIN reached USING (airport)
