-- include: star
, d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL),
p AS (SELECT order_id, max(_loaded_at) AS newest FROM d GROUP BY order_id),
latest AS (SELECT d.* FROM d JOIN p ON p.order_id = d.order_id AND p.newest = d._loaded_at),
dep AS (SELECT trip_id, min(start_timestamp) AS departure FROM stg_trip WHERE start_timestamp IS NOT NULL GROUP BY trip_id),
m AS (
    SELECT l.order_id, l.status, CAST(date_trunc('month', dep.departure) AS DATE) AS month
    FROM latest l JOIN dep ON dep.trip_id = l.trip_id
)
SELECT month, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN status = 'Cancelled' THEN order_id END) AS cancelled,
       count(DISTINCT CASE WHEN status = 'Cancelled' THEN order_id END) / count(DISTINCT order_id) AS cancel_rate
FROM m GROUP BY month
