-- include: star
, dep AS (SELECT trip_id, min(start_timestamp) AS departure FROM stg_trip WHERE start_timestamp IS NOT NULL GROUP BY trip_id),
late AS (
    SELECT o._loaded_at, (epoch_us(o._loaded_at) - epoch_us(dep.departure)) / 3600000000.0 AS delay
    FROM order_feed o JOIN dep ON dep.trip_id = o.trip_id
    WHERE o._loaded_at IS NOT NULL AND epoch_us(o._loaded_at) > epoch_us(dep.departure)
)
SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS late_rows, CAST(max(delay) AS DOUBLE) AS max_delay_hours
FROM late GROUP BY 1
