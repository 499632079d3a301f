-- include: star
, g AS (
    SELECT l.continent, l.country, f.price_eur, f.num_orders
    FROM fct f
    LEFT JOIN dim_trip_b t ON t.trip_key = f.trip_key
    LEFT JOIN dim_location_v l ON l.location_key = t.origin_location_key
)
SELECT 'country' AS level, continent, country, CAST(sum(price_eur) AS DECIMAL(28, 2)) AS revenue, CAST(sum(num_orders) AS BIGINT) AS seats
FROM g GROUP BY continent, country
UNION ALL
SELECT 'continent', continent, NULL, CAST(sum(price_eur) AS DECIMAL(28, 2)), CAST(sum(num_orders) AS BIGINT)
FROM g GROUP BY continent
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(price_eur) AS DECIMAL(28, 2)), CAST(sum(num_orders) AS BIGINT) FROM g
