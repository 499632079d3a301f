-- include: star
, weekly AS (
    SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(price_eur) AS revenue
    FROM fct WHERE order_date IS NOT NULL GROUP BY 1
),
weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM (SELECT min(week_start) AS lo, max(week_start) AS hi FROM weekly) b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 7 DAY) t(w)
),
filled AS (
    SELECT k.week_start, CAST(coalesce(w.revenue, 0) AS DECIMAL(28, 2)) AS revenue
    FROM weeks k LEFT JOIN weekly w USING (week_start)
)
SELECT week_start, revenue,
       CAST(avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DOUBLE) AS trailing_4wk_mean
FROM filled
