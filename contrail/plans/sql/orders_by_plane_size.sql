-- include: star
SELECT a.plane_size_category, CAST(sum(f.num_orders) AS BIGINT) AS seats,
       count(DISTINCT f.customer_key) AS customers
FROM fct f
LEFT JOIN dim_trip_b t ON t.trip_key = f.trip_key
LEFT JOIN dim_aeroplane_v a ON a.aeroplane_key = t.aeroplane_key
GROUP BY a.plane_size_category
