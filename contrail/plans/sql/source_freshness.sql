WITH m AS (
    SELECT 'order_feed' AS source_name, max(_loaded_at) AS max_loaded_at FROM order_feed
    UNION ALL SELECT 'trip_feed', max(_loaded_at) FROM trip_feed
    UNION ALL SELECT 'customer_feed', max(_loaded_at) FROM customer_feed
    UNION ALL SELECT 'customer_group_feed', max(_loaded_at) FROM customer_group_feed
    UNION ALL SELECT 'aeroplane_feed', max(_loaded_at) FROM aeroplane_feed
),
a AS (
    SELECT source_name, max_loaded_at,
           (epoch_us(TIMESTAMPTZ '2025-07-01 12:00:00+00') - epoch_us(max_loaded_at)) / 1000000.0 AS age_seconds
    FROM m
)
SELECT source_name, max_loaded_at, CAST(age_seconds AS DOUBLE) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn'
            ELSE 'pass' END AS status
FROM a
