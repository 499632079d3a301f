-- include: star
, d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL),
p AS (SELECT order_id, max(_loaded_at) AS newest FROM d GROUP BY order_id),
latest AS (SELECT d.* FROM d JOIN p ON p.order_id = d.order_id AND p.newest = d._loaded_at),
dep AS (SELECT trip_id, min(start_timestamp) AS departure FROM stg_trip WHERE start_timestamp IS NOT NULL GROUP BY trip_id)
SELECT CAST(date_trunc('month', dep.departure) AS DATE) AS month, count(DISTINCT l.order_id) AS orders,
       CAST(sum(CAST(l.price_eur AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS revenue
FROM latest l JOIN dep ON dep.trip_id = l.trip_id
WHERE l.status IN ('Booked', 'Finished')
GROUP BY 1
