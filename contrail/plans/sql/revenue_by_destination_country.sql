-- include: star
SELECT l.country, CAST(sum(f.price_eur) AS DECIMAL(28, 2)) AS revenue
FROM fct f
LEFT JOIN dim_trip_b t ON t.trip_key = f.trip_key
LEFT JOIN dim_location_v l ON l.location_key = t.destination_location_key
GROUP BY l.country
