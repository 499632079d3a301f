WITH flagged AS (
    SELECT o.*,
           list_filter([
               CASE WHEN o.status IS NOT NULL AND o.status NOT IN ('Booked', 'Finished', 'Cancelled') THEN 'bad_status' END,
               CASE WHEN CAST(o.price_eur AS DECIMAL(18, 2)) <= 0 THEN 'non_positive_price' END,
               CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' END,
               CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
               CASE WHEN o.trip_id IS NULL THEN 'null_trip_id' END,
               CASE WHEN o.customer_id IS NOT NULL
                         AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
                    THEN 'unknown_customer' END,
               CASE WHEN o.trip_id IS NOT NULL
                         AND NOT EXISTS (SELECT 1 FROM trip_feed t WHERE t.trip_id = o.trip_id)
                    THEN 'unknown_trip' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM order_feed o
)
SELECT * FROM flagged WHERE len(reasons) > 0
