WITH d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL),
p AS (SELECT order_id, max(_loaded_at) AS newest, count(*) AS n_versions FROM d GROUP BY order_id)
SELECT d.order_id, d.customer_id, d.trip_id, CAST(d.price_eur AS DECIMAL(18, 2)) AS price_eur,
       d.seat_no, d.status, d._loaded_at, p.n_versions
FROM d JOIN p ON p.order_id = d.order_id AND p.newest = d._loaded_at
