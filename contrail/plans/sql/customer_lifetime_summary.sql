-- include: star
SELECT customer_key, count(DISTINCT order_id) AS orders, CAST(sum(num_orders) AS BIGINT) AS seats,
       CAST(sum(price_eur) AS DECIMAL(28, 2)) AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fct WHERE customer_key IS NOT NULL GROUP BY customer_key
