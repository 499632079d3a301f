-- include: star
SELECT order_id, trip_key, customer_key, price_eur, _loaded_at FROM fct WHERE price_eur <= 0
