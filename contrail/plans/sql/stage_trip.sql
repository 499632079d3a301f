-- include: star
SELECT * FROM stg_trip
