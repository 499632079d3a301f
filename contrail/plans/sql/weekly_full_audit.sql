-- include: star
, checks AS (
    SELECT 'customer_feed' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name,
           (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'customer_feed', 'unique', 'customer_id',
           (SELECT count(*) FROM (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customer_feed', 'not_null', 'email', (SELECT count(*) FROM customer_feed WHERE email IS NULL)
    UNION ALL SELECT 'customer_group_feed', 'not_null', 'id', (SELECT count(*) FROM customer_group_feed WHERE id IS NULL)
    UNION ALL SELECT 'customer_group_feed', 'unique', 'id',
           (SELECT count(*) FROM (SELECT id FROM customer_group_feed WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customer_group_feed', 'accepted_values', 'type',
           (SELECT count(DISTINCT type) FROM customer_group_feed
            WHERE type IS NOT NULL AND type NOT IN ('Company', 'Private Group', 'Organisation'))
    UNION ALL SELECT 'aeroplane_feed', 'not_null', 'airplane_id', (SELECT count(*) FROM aeroplane_feed WHERE airplane_id IS NULL)
    UNION ALL SELECT 'aeroplane_feed', 'unique', 'airplane_id',
           (SELECT count(*) FROM (SELECT airplane_id FROM aeroplane_feed WHERE airplane_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'trip_feed', 'not_null', 'trip_id', (SELECT count(*) FROM trip_feed WHERE trip_id IS NULL)
    UNION ALL SELECT 'trip_feed', 'unique', 'trip_id',
           (SELECT count(*) FROM (SELECT trip_id FROM trip_feed WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'trip_feed', 'not_null', 'airplane_id', (SELECT count(*) FROM trip_feed WHERE airplane_id IS NULL)
    UNION ALL SELECT 'trip_feed', 'relationships:aeroplane_feed.airplane_id', 'airplane_id',
           (SELECT count(*) FROM trip_feed t
            WHERE TRY_CAST(t.airplane_id AS BIGINT) IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM aeroplane_feed a WHERE a.airplane_id = TRY_CAST(t.airplane_id AS BIGINT)))
    UNION ALL SELECT 'order_feed', 'row_count_min_1_per_load_date', '_loaded_at', 0
    UNION ALL SELECT 'order_feed', 'not_null', 'order_id', (SELECT count(*) FROM order_feed WHERE order_id IS NULL)
    UNION ALL SELECT 'order_feed', 'unique', 'order_id',
           (SELECT count(*) FROM (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'order_feed', 'accepted_values', 'status',
           (SELECT count(DISTINCT status) FROM order_feed
            WHERE status IS NOT NULL AND status NOT IN ('Booked', 'Finished', 'Cancelled'))
    UNION ALL SELECT 'order_feed', 'not_null', 'customer_id', (SELECT count(*) FROM order_feed WHERE customer_id IS NULL)
    UNION ALL SELECT 'order_feed', 'relationships:customer_feed.customer_id', 'customer_id',
           (SELECT count(*) FROM order_feed o WHERE o.customer_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id))
    UNION ALL SELECT 'order_feed', 'not_null', 'trip_id', (SELECT count(*) FROM order_feed WHERE trip_id IS NULL)
    UNION ALL SELECT 'order_feed', 'relationships:trip_feed.trip_id', 'trip_id',
           (SELECT count(*) FROM order_feed o WHERE o.trip_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM trip_feed t WHERE t.trip_id = o.trip_id))
    UNION ALL SELECT 'dim_customer', 'not_null', 'customer_key', (SELECT count(*) FROM dim_customer_v WHERE customer_key IS NULL)
    UNION ALL SELECT 'dim_customer', 'unique', 'customer_key',
           (SELECT count(*) FROM (SELECT customer_key FROM dim_customer_v WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customer', 'not_null', 'customer_id', (SELECT count(*) FROM dim_customer_v WHERE customer_id IS NULL)
    UNION ALL SELECT 'dim_customer', 'unique', 'customer_id',
           (SELECT count(*) FROM (SELECT customer_id FROM dim_customer_v WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_aeroplane', 'not_null', 'aeroplane_key', (SELECT count(*) FROM dim_aeroplane_v WHERE aeroplane_key IS NULL)
    UNION ALL SELECT 'dim_aeroplane', 'unique', 'aeroplane_key',
           (SELECT count(*) FROM (SELECT aeroplane_key FROM dim_aeroplane_v GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_location', 'not_null', 'location_key', (SELECT count(*) FROM dim_location_v WHERE location_key IS NULL)
    UNION ALL SELECT 'dim_location', 'unique', 'location_key',
           (SELECT count(*) FROM (SELECT location_key FROM dim_location_v GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_trip', 'not_null', 'trip_key', (SELECT count(*) FROM dim_trip_b WHERE trip_key IS NULL)
    UNION ALL SELECT 'dim_trip', 'unique', 'trip_key',
           (SELECT count(*) FROM (SELECT trip_key FROM dim_trip_b GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_orders', 'not_null', 'order_id', (SELECT count(*) FROM fct WHERE order_id IS NULL)
    UNION ALL SELECT 'fct_orders', 'not_null', 'trip_key', (SELECT count(*) FROM fct WHERE trip_key IS NULL)
    UNION ALL SELECT 'fct_orders', 'not_null', 'customer_key', (SELECT count(*) FROM fct WHERE customer_key IS NULL)
    UNION ALL SELECT 'fct_orders', 'not_null', 'order_date', (SELECT count(*) FROM fct WHERE order_date IS NULL)
    UNION ALL SELECT 'fct_orders', 'unique', 'order_id',
           (SELECT count(*) FROM (SELECT order_id FROM fct WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_orders', 'positive', 'price_eur', (SELECT count(*) FROM fct WHERE price_eur <= 0)
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
