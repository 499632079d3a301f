-- include: star
SELECT l.continent AS origin_continent, a.plane_size_category, c.customer_type,
       CAST(sum(f.price_eur) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(f.num_orders) AS BIGINT) AS seats,
       count(DISTINCT f.customer_key) AS customers
FROM fct f
LEFT JOIN dim_customer_v c ON c.customer_key = f.customer_key
LEFT JOIN dim_trip_b t ON t.trip_key = f.trip_key
LEFT JOIN dim_aeroplane_v a ON a.aeroplane_key = t.aeroplane_key
LEFT JOIN dim_location_v l ON l.location_key = t.origin_location_key
GROUP BY 1, 2, 3
