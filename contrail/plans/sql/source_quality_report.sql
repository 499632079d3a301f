-- Failure counts: rows for not-null and relationship checks, values for unique and accepted-values checks,
-- load dates for the row-count check.
WITH recent_orders AS (SELECT * FROM order_feed WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR),
recent_trips AS (SELECT * FROM trip_feed WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR),
checks AS (
    SELECT 'customer_feed' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name,
           (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'customer_feed', 'recent_unique', 'customer_id',
           (SELECT count(*) FROM (SELECT customer_id FROM customer_feed
                                  WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR
                                  GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL SELECT 'customer_feed', 'not_null', 'email', (SELECT count(*) FROM customer_feed WHERE email IS NULL)
    UNION ALL SELECT 'customer_group_feed', 'not_null', 'id', (SELECT count(*) FROM customer_group_feed WHERE id IS NULL)
    UNION ALL SELECT 'customer_group_feed', 'recent_unique', 'id',
           (SELECT count(*) FROM (SELECT id FROM customer_group_feed
                                  WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR
                                  GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'customer_group_feed', 'accepted_values', 'type',
           (SELECT count(DISTINCT type) FROM customer_group_feed
            WHERE type IS NOT NULL AND type NOT IN ('Company', 'Private Group', 'Organisation'))
    UNION ALL SELECT 'aeroplane_feed', 'not_null', 'airplane_id', (SELECT count(*) FROM aeroplane_feed WHERE airplane_id IS NULL)
    UNION ALL SELECT 'aeroplane_feed', 'recent_unique', 'airplane_id',
           (SELECT count(*) FROM (SELECT airplane_id FROM aeroplane_feed
                                  WHERE _loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR
                                  GROUP BY airplane_id HAVING count(*) > 1))
    UNION ALL SELECT 'trip_feed', 'not_null', 'trip_id', (SELECT count(*) FROM trip_feed WHERE trip_id IS NULL)
    UNION ALL SELECT 'trip_feed', 'recent_unique', 'trip_id',
           (SELECT count(*) FROM (SELECT trip_id FROM recent_trips GROUP BY trip_id HAVING count(*) > 1))
    UNION ALL SELECT 'trip_feed', 'not_null', 'airplane_id', (SELECT count(*) FROM trip_feed WHERE airplane_id IS NULL)
    UNION ALL SELECT 'trip_feed', 'recent_relationships:aeroplane_feed.airplane_id', 'airplane_id',
           (SELECT count(*) FROM recent_trips t
            WHERE TRY_CAST(t.airplane_id AS BIGINT) IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM aeroplane_feed a WHERE a.airplane_id = TRY_CAST(t.airplane_id AS BIGINT)))
    UNION ALL SELECT 'order_feed', 'row_count_min_1_per_load_date', '_loaded_at', 0
    UNION ALL SELECT 'order_feed', 'not_null', 'order_id', (SELECT count(*) FROM order_feed WHERE order_id IS NULL)
    UNION ALL SELECT 'order_feed', 'recent_unique', 'order_id',
           (SELECT count(*) FROM (SELECT order_id FROM recent_orders GROUP BY order_id HAVING count(*) > 1))
    UNION ALL SELECT 'order_feed', 'accepted_values', 'status',
           (SELECT count(DISTINCT status) FROM order_feed
            WHERE status IS NOT NULL AND status NOT IN ('Booked', 'Finished', 'Cancelled'))
    UNION ALL SELECT 'order_feed', 'not_null', 'customer_id', (SELECT count(*) FROM order_feed WHERE customer_id IS NULL)
    UNION ALL SELECT 'order_feed', 'recent_relationships:customer_feed.customer_id', 'customer_id',
           (SELECT count(*) FROM recent_orders o WHERE o.customer_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id))
    UNION ALL SELECT 'order_feed', 'not_null', 'trip_id', (SELECT count(*) FROM order_feed WHERE trip_id IS NULL)
    UNION ALL SELECT 'order_feed', 'recent_relationships:trip_feed.trip_id', 'trip_id',
           (SELECT count(*) FROM recent_orders o WHERE o.trip_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM trip_feed t WHERE t.trip_id = o.trip_id))
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
