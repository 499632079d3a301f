SELECT 'order_feed' AS source_name, count(*) AS row_count FROM order_feed
UNION ALL SELECT 'trip_feed', count(*) FROM trip_feed
UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
UNION ALL SELECT 'customer_group_feed', count(*) FROM customer_group_feed
UNION ALL SELECT 'aeroplane_feed', count(*) FROM aeroplane_feed
UNION ALL SELECT 'model_spec_feed', count(*) FROM model_spec_feed
UNION ALL SELECT 'city_gazetteer', count(*) FROM city_gazetteer
