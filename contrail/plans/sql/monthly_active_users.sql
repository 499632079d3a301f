-- include: star
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT customer_key) AS active_users
FROM fct WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1
