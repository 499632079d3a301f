-- include: star
, r AS (SELECT * FROM fct WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 72 HOUR),
checks AS (
    SELECT 'order_id_not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM r
    UNION ALL SELECT 'trip_key_not_null', count(*) FILTER (WHERE trip_key IS NULL) FROM r
    UNION ALL SELECT 'customer_key_not_null', count(*) FILTER (WHERE customer_key IS NULL) FROM r
    UNION ALL SELECT 'order_date_not_null', count(*) FILTER (WHERE order_date IS NULL) FROM r
    UNION ALL SELECT 'order_id_unique', count(*) FROM (SELECT order_id FROM r GROUP BY order_id HAVING count(*) > 1)
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
