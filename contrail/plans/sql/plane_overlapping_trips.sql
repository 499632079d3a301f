-- include: star
, t AS (
    SELECT DISTINCT trip_id, airplane_id, start_timestamp AS s, end_timestamp AS e FROM stg_trip
    WHERE trip_id IS NOT NULL AND airplane_id IS NOT NULL AND start_timestamp IS NOT NULL
      AND end_timestamp IS NOT NULL AND start_timestamp < end_timestamp
)
SELECT DISTINCT a.airplane_id, a.trip_id AS trip_id_a, b.trip_id AS trip_id_b
FROM t a JOIN t b ON a.airplane_id = b.airplane_id AND a.trip_id < b.trip_id AND a.s < b.e AND b.s < a.e
