WITH r AS (SELECT * FROM order_feed WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR)
SELECT 'order_id' AS check_column, * FROM r WHERE order_id IS NULL
UNION ALL SELECT 'customer_id', * FROM r WHERE customer_id IS NULL
UNION ALL SELECT 'trip_id', * FROM r WHERE trip_id IS NULL
