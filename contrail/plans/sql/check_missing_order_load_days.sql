WITH bounds AS (
    SELECT min(CAST(_loaded_at AS DATE)) AS lo, max(CAST(_loaded_at AS DATE)) AS hi
    FROM order_feed WHERE _loaded_at IS NOT NULL
),
days AS (
    SELECT CAST(d AS DATE) AS load_date FROM bounds, range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT load_date FROM days
WHERE load_date NOT IN (SELECT CAST(_loaded_at AS DATE) FROM order_feed WHERE _loaded_at IS NOT NULL)
