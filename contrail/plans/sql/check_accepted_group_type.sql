SELECT type, count(*) AS n_records FROM customer_group_feed
WHERE type IS NOT NULL AND type NOT IN ('Company', 'Private Group', 'Organisation') GROUP BY type
