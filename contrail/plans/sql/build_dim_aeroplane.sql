-- include: star
SELECT * FROM dim_aeroplane_v
