WITH r AS (SELECT * FROM order_feed WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR)
SELECT 'customer' AS relation, order_id, customer_id AS missing_id FROM r
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'trip', order_id, trip_id FROM r
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trip_feed WHERE trip_id IS NOT NULL)
