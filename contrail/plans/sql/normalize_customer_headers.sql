SELECT customer_id, name, customer_group_id, email, phone_number, _loaded_at FROM customer_feed
