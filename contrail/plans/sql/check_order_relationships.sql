SELECT 'customer' AS relation, o.customer_id AS missing_id, count(*) AS n_records
FROM order_feed o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
GROUP BY o.customer_id
UNION ALL
SELECT 'trip', o.trip_id, count(*)
FROM order_feed o
WHERE o.trip_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trip_feed t WHERE t.trip_id = o.trip_id)
GROUP BY o.trip_id
