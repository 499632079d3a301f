SELECT date_trunc('hour', _loaded_at) AS window_start, count(*) AS n_records
FROM order_feed WHERE _loaded_at IS NOT NULL GROUP BY 1
