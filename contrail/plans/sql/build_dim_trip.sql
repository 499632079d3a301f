-- include: star
SELECT trip_key, trip_id, aeroplane_key, origin_location_key, destination_location_key,
       start_timestamp, end_timestamp, duration_hours, trip_distance_category
FROM dim_trip_b
