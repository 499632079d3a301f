WITH bounds AS (
    SELECT min(CAST(_loaded_at AS DATE)) AS lo, max(CAST(_loaded_at AS DATE)) AS hi
    FROM order_feed WHERE _loaded_at IS NOT NULL
),
days AS (
    SELECT CAST(d AS DATE) AS load_date FROM bounds, range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS n FROM order_feed
    WHERE _loaded_at IS NOT NULL GROUP BY 1
),
daily AS (
    SELECT d.load_date, coalesce(c.n, 0) AS n_records FROM days d LEFT JOIN counts c USING (load_date)
),
w AS (
    SELECT load_date, n_records,
           avg(n_records) OVER (ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS trailing_mean
    FROM daily
)
SELECT load_date, n_records, CAST(trailing_mean AS DOUBLE) AS trailing_mean,
       CASE WHEN trailing_mean IS NULL OR trailing_mean = 0 THEN false
            ELSE n_records >= 5 * trailing_mean OR n_records <= trailing_mean / 5 END AS is_anomaly
FROM w
