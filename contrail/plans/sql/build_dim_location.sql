-- include: star
SELECT * FROM dim_location_v
