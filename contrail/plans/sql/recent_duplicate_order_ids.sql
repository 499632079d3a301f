SELECT order_id, count(*) AS n_records FROM order_feed
WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY order_id HAVING count(*) > 1
