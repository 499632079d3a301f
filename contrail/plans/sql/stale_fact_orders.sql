WITH newest AS (
    SELECT order_id, max(_loaded_at) AS order_loaded_at FROM order_feed
    WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL GROUP BY order_id
),
cur AS (
    SELECT DISTINCT o.order_id, o.trip_id, o.customer_id, o._loaded_at AS order_loaded_at
    FROM order_feed o JOIN newest n ON n.order_id = o.order_id AND n.order_loaded_at = o._loaded_at
),
trip_new AS (SELECT trip_id, max(_loaded_at) AS parent_loaded_at FROM trip_feed WHERE _loaded_at IS NOT NULL GROUP BY trip_id),
cust_new AS (
    SELECT customer_id, max(_loaded_at) AS parent_loaded_at FROM customer_feed
    WHERE customer_id IS NOT NULL AND _loaded_at IS NOT NULL GROUP BY customer_id
)
SELECT DISTINCT 'trip' AS relation, c.order_id, c.trip_id AS parent_id, c.order_loaded_at, t.parent_loaded_at
FROM cur c JOIN trip_new t ON t.trip_id = c.trip_id WHERE t.parent_loaded_at > c.order_loaded_at
UNION ALL
SELECT DISTINCT 'customer', c.order_id, c.customer_id, c.order_loaded_at, u.parent_loaded_at
FROM cur c JOIN cust_new u ON u.customer_id = c.customer_id WHERE u.parent_loaded_at > c.order_loaded_at
