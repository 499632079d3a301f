-- include: star
SELECT c.customer_type, count(DISTINCT f.customer_key) AS customers
FROM fct f
JOIN dim_customer_v c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY c.customer_type
