-- include: star
SELECT price_category, CAST(sum(num_orders) AS BIGINT) AS seats, CAST(sum(price_eur) AS DECIMAL(28, 2)) AS revenue
FROM fct GROUP BY price_category
