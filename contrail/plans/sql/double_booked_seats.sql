WITH d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL),
p AS (SELECT order_id, max(_loaded_at) AS newest FROM d GROUP BY order_id),
latest AS (SELECT d.* FROM d JOIN p ON p.order_id = d.order_id AND p.newest = d._loaded_at)
SELECT trip_id, seat_no, count(DISTINCT order_id) AS n_orders
FROM latest
WHERE status IN ('Booked', 'Finished') AND trip_id IS NOT NULL AND seat_no IS NOT NULL
GROUP BY trip_id, seat_no HAVING count(DISTINCT order_id) >= 2
