SELECT
    source_airport AS src,
    destination_airport AS dst,
    count(*) AS route_count,
    count(DISTINCT airline) AS airline_count
FROM airline_routes
GROUP BY src, dst
HAVING count(*) > 5
