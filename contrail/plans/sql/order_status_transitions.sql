WITH d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL),
ambiguous AS (SELECT DISTINCT order_id FROM d GROUP BY order_id, _loaded_at HAVING count(*) > 1),
v AS (
    SELECT order_id, status,
           lag(status) OVER (PARTITION BY order_id ORDER BY _loaded_at) AS prev_status,
           row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at) AS rn
    FROM d WHERE order_id NOT IN (SELECT order_id FROM ambiguous)
)
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions
FROM v WHERE rn > 1 GROUP BY 1, 2
