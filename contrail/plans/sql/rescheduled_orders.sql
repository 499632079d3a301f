-- include: star,
latest AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.trip_id, o.price_eur, o.seat_no, o.status, o._loaded_at, m.first_at
    FROM order_feed o
    JOIN (SELECT order_id, max(_loaded_at) AS last_at, min(_loaded_at) AS first_at FROM order_feed GROUP BY order_id) m
      ON m.order_id = o.order_id AND m.last_at = o._loaded_at
),
departures AS (
    SELECT trip_id, _loaded_at, max(start_timestamp) AS start_at
    FROM stg_trip
    WHERE start_timestamp IS NOT NULL AND _loaded_at IS NOT NULL
    GROUP BY ALL
),
dated AS (
    SELECT l.*,
           (SELECT arg_max(d.start_at, d._loaded_at) FROM departures d
            WHERE d.trip_id = l.trip_id AND d._loaded_at <= l.first_at) AS booked_departure,
           (SELECT arg_max(d.start_at, d._loaded_at) FROM departures d WHERE d.trip_id = l.trip_id) AS current_departure
    FROM latest l
    WHERE l.status = 'Booked'
)
SELECT order_id, customer_id, trip_id, seat_no, booked_departure, current_departure,
       CAST(trunc((epoch_us(current_departure) - epoch_us(booked_departure)) / 60000000.0) AS BIGINT) AS shift_minutes
FROM dated
WHERE booked_departure <> current_departure
