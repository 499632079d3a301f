-- The newest rows of every order and trip, picked anew for each snapshot.
WITH
s AS (SELECT CAST(range AS DATE) AS snapshot FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2025-07-02', INTERVAL 1 MONTH)),
o AS (SELECT * FROM order_feed JOIN s ON _loaded_at < snapshot WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY snapshot, order_id ORDER BY _loaded_at DESC, status DESC NULLS LAST,
              seat_no DESC NULLS LAST, price_eur DESC NULLS LAST, trip_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
t AS (SELECT * FROM trip_feed JOIN s ON _loaded_at < snapshot WHERE trip_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY snapshot, trip_id ORDER BY _loaded_at DESC, end_timestamp DESC NULLS LAST,
              start_timestamp DESC NULLS LAST, airplane_id DESC NULLS LAST, destination_city DESC NULLS LAST,
              origin_city DESC NULLS LAST) = 1),
k AS (
    SELECT o.snapshot, coalesce(CAST(o.price_eur AS DECIMAL(18, 2)), 0) AS price, o.status,
           CAST(date_trunc('month', TRY_CAST(replace(replace(t.start_timestamp, 'Z', ''), 'T', ' ') AS TIMESTAMP)) AS DATE) AS month
    FROM o LEFT JOIN t ON t.snapshot = o.snapshot AND t.trip_id = o.trip_id
),
m AS (SELECT snapshot, month, count(*) AS orders, sum(price) AS revenue, sum(price) FILTER (status = 'Cancelled') AS cancelled
      FROM k GROUP BY ALL),
f AS (SELECT month, min(snapshot) AS first FROM m GROUP BY month),
g AS (SELECT s.snapshot, f.month, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, coalesce(cancelled, 0) AS cancelled
      FROM f JOIN s ON s.snapshot >= f.first
      LEFT JOIN m ON m.snapshot = s.snapshot AND m.month IS NOT DISTINCT FROM f.month)
SELECT snapshot, month, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(cancelled AS DECIMAL(28, 2)) AS cancelled_revenue,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY snapshot), 0) AS DECIMAL(28, 2)) AS revenue_change
FROM g
