-- include: star
SELECT t.trip_distance_category, CAST(sum(f.num_orders) AS BIGINT) AS seats,
       CAST(sum(f.price_eur) AS DECIMAL(28, 2)) AS revenue
FROM fct f
LEFT JOIN dim_trip_b t ON t.trip_key = f.trip_key
GROUP BY t.trip_distance_category
