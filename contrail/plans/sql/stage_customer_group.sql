SELECT id AS customer_group_id, type AS customer_group_type, name AS customer_group_name, registry_number, _loaded_at
FROM customer_group_feed
