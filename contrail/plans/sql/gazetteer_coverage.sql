WITH c AS (
    SELECT origin_city AS city FROM trip_feed WHERE origin_city IS NOT NULL
    UNION ALL
    SELECT destination_city FROM trip_feed
    WHERE destination_city IS NOT NULL AND (origin_city IS NULL OR origin_city <> destination_city)
)
SELECT city, count(*) AS trip_rows FROM c
WHERE city NOT IN (SELECT city FROM city_gazetteer)
GROUP BY city
