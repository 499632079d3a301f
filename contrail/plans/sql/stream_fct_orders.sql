-- include: star
, d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL),
p AS (SELECT order_id, max(_loaded_at) AS newest FROM d GROUP BY order_id),
cur_raw AS (
    SELECT d.* FROM d JOIN p ON p.order_id = d.order_id AND d._loaded_at IS NOT DISTINCT FROM p.newest
    UNION ALL
    SELECT * FROM order_feed WHERE order_id IS NULL
),
cur AS (
    SELECT order_id, customer_id, trip_id, CAST(price_eur AS DECIMAL(18, 2)) AS price_eur, seat_no, status, _loaded_at
    FROM cur_raw
)
SELECT o.order_id, t.trip_key, c.customer_key, CAST(t.start_timestamp AS DATE) AS order_date,
       o.seat_no, o.status, o.price_eur, 1 AS num_orders,
       CASE WHEN o.price_eur < 500 THEN 'Low Cost' WHEN o.price_eur < 1500 THEN 'Standard' ELSE 'Premium' END AS price_category,
       o._loaded_at
FROM cur o
LEFT JOIN dim_trip_b t ON t.trip_id = o.trip_id
LEFT JOIN dim_customer_v c ON c.customer_id = o.customer_id
