-- include: star
SELECT * FROM stg_order
