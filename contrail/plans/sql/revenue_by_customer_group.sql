-- include: star
SELECT c.customer_group_name, c.customer_group_type, c.registry_number,
       CAST(sum(f.price_eur) AS DECIMAL(28, 2)) AS revenue, CAST(sum(f.num_orders) AS BIGINT) AS seats,
       count(DISTINCT f.customer_key) AS customers
FROM fct f
LEFT JOIN dim_customer_v c ON c.customer_key = f.customer_key
GROUP BY 1, 2, 3
