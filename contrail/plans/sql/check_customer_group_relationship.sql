SELECT c.customer_group_id, count(*) AS n_records
FROM customer_feed c
WHERE c.customer_group_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_group_feed g WHERE g.id = c.customer_group_id)
GROUP BY c.customer_group_id
