-- include: star
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer_v
UNION ALL SELECT 'dim_aeroplane', count(*) FROM dim_aeroplane_v
UNION ALL SELECT 'dim_location', count(*) FROM dim_location_v
UNION ALL SELECT 'dim_trip', count(*) FROM dim_trip_b
UNION ALL SELECT 'dim_date', 4018
UNION ALL SELECT 'fct_orders', count(*) FROM fct
