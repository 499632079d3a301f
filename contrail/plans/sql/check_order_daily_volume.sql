SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS n_records
FROM order_feed GROUP BY 1 HAVING count(*) < 1
