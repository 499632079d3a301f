SELECT CAST(d AS DATE) AS date_day, CAST(date_trunc('month', d) AS DATE) AS month
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
