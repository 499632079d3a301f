-- include: star
, routes AS (
    SELECT t.origin_city, t.destination_city,
           CAST(sum(f.price_eur) AS DECIMAL(28, 2)) AS revenue, CAST(sum(f.num_orders) AS BIGINT) AS seats
    FROM fct f
    JOIN stg_trip t ON md5(CAST(t.trip_id AS VARCHAR)) = f.trip_key
    WHERE t.origin_city IS NOT NULL AND t.destination_city IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, origin_city COLLATE "C", destination_city COLLATE "C") AS INTEGER) AS rank,
           origin_city, destination_city, revenue, seats
    FROM routes
)
SELECT * FROM ranked WHERE rank <= 20
