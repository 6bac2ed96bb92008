SELECT
    source_airport AS src,
    destination_airport AS dst,
    count(*) AS "count",
    '#3358FF' AS source_color,
    '#FF3F33' AS destination_color
FROM airline_routes
GROUP BY src, dst
HAVING count(*) > 5
