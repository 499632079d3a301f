-- include: star
SELECT c.customer_type, CAST(sum(f.price_eur) AS DECIMAL(28, 2)) AS revenue
FROM fct f
LEFT JOIN dim_customer_v c ON c.customer_key = f.customer_key
GROUP BY c.customer_type
