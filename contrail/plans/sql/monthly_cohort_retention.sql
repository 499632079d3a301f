-- include: star
, active AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS activity_month
    FROM fct WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
cohort AS (SELECT customer_key, min(activity_month) AS cohort_month FROM active GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month, a.activity_month,
       CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM active a JOIN cohort c USING (customer_key) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, a.activity_month, s.cohort_size
