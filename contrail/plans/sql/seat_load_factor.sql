-- include: star
, d AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND _loaded_at IS NOT NULL),
p AS (SELECT order_id, max(_loaded_at) AS newest FROM d GROUP BY order_id),
latest AS (SELECT d.* FROM d JOIN p ON p.order_id = d.order_id AND p.newest = d._loaded_at),
booked AS (
    SELECT trip_id, count(DISTINCT seat_no) AS booked_seats FROM latest
    WHERE status IN ('Booked', 'Finished') AND seat_no IS NOT NULL GROUP BY trip_id
),
cap AS (
    SELECT t.trip_id, max(a.max_seats) AS max_seats
    FROM trip_feed t JOIN dim_aeroplane_v a ON a.aeroplane_id = TRY_CAST(t.airplane_id AS BIGINT)
    GROUP BY t.trip_id
),
trips AS (SELECT DISTINCT trip_id FROM trip_feed)
SELECT t.trip_id, coalesce(b.booked_seats, 0) AS booked_seats, CAST(c.max_seats AS INTEGER) AS max_seats,
       CASE WHEN c.max_seats IS NULL OR c.max_seats = 0 THEN NULL
            ELSE coalesce(b.booked_seats, 0) / c.max_seats END AS load_factor
FROM trips t LEFT JOIN booked b USING (trip_id) LEFT JOIN cap c USING (trip_id)
