-- include: star
SELECT order_date AS date_day, count(DISTINCT customer_key) AS active_users
FROM fct WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY order_date
