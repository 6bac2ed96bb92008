WITH edges AS (
    SELECT source_airport AS src, destination_airport AS dst
    FROM airline_routes
    WHERE src IS NOT NULL AND dst IS NOT NULL
), lanes AS (
    SELECT src, dst, count(*) AS route_count FROM edges WHERE src != dst GROUP BY ALL
), detours AS (
    SELECT a.src, b.dst, a.dst AS via FROM lanes a JOIN lanes b ON a.dst = b.src
)
SELECT src, dst, route_count, count(via) AS via_count
FROM lanes
LEFT JOIN detours USING (src, dst)
GROUP BY ALL
