-- include: star
SELECT * FROM dim_customer_v
