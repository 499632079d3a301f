WITH d AS (SELECT DISTINCT * FROM customer_feed WHERE customer_id IS NOT NULL),
p AS (SELECT customer_id, max(_loaded_at) AS newest FROM d GROUP BY customer_id)
SELECT d.customer_id, d.name AS customer_name, d.customer_group_id, d.email, d.phone_number, d._loaded_at
FROM d JOIN p ON p.customer_id = d.customer_id AND p.newest = d._loaded_at
