SELECT 'order_id' AS check_column, * FROM order_feed WHERE order_id IS NULL
UNION ALL SELECT 'customer_id', * FROM order_feed WHERE customer_id IS NULL
UNION ALL SELECT 'trip_id', * FROM order_feed WHERE trip_id IS NULL
