-- include: star,
trips AS (SELECT f.*, t.aeroplane_key, t.origin_location_key, t.destination_location_key, t.trip_distance_category
          FROM fct f LEFT JOIN dim_trip_b t ON t.trip_key = f.trip_key),
sizes AS (SELECT t.*, a.plane_size_category FROM trips t LEFT JOIN dim_aeroplane_v a ON a.aeroplane_key = t.aeroplane_key),
types AS (SELECT f.*, c.customer_type FROM fct f LEFT JOIN dim_customer_v c ON c.customer_key = f.customer_key),
active AS (SELECT order_date, customer_key FROM fct WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
figures AS (
    SELECT 'revenue_by_origin_country' AS kpi, l.country AS group_value, 'revenue' AS measure, sum(price_eur) AS value
    FROM trips LEFT JOIN dim_location_v l ON l.location_key = origin_location_key GROUP BY ALL
    UNION ALL
    SELECT 'revenue_by_destination_country', l.country, 'revenue', sum(price_eur)
    FROM trips LEFT JOIN dim_location_v l ON l.location_key = destination_location_key GROUP BY ALL
    UNION ALL
    SELECT 'revenue_by_plane_size', plane_size_category, 'revenue', sum(price_eur) FROM sizes GROUP BY ALL
    UNION ALL
    SELECT 'revenue_by_customer_type', customer_type, 'revenue', sum(price_eur) FROM types GROUP BY ALL
    UNION ALL
    SELECT 'customers_by_type', customer_type, 'customers', count(DISTINCT customer_key) FROM types
    WHERE customer_type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'orders_by_trip_distance', trip_distance_category, 'seats', count(*) FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'orders_by_trip_distance', trip_distance_category, 'revenue', sum(price_eur) FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'orders_by_price_category', price_category, 'seats', count(*) FROM fct GROUP BY ALL
    UNION ALL
    SELECT 'orders_by_price_category', price_category, 'revenue', sum(price_eur) FROM fct GROUP BY ALL
    UNION ALL
    SELECT 'orders_by_plane_size', plane_size_category, 'seats', count(*) FROM sizes GROUP BY ALL
    UNION ALL
    SELECT 'orders_by_plane_size', plane_size_category, 'customers', count(DISTINCT customer_key) FROM sizes GROUP BY ALL
    UNION ALL
    SELECT 'daily_active_users', CAST(order_date AS VARCHAR), 'active_users', count(DISTINCT customer_key)
    FROM active GROUP BY ALL
    UNION ALL
    SELECT 'monthly_active_users', CAST(CAST(date_trunc('month', order_date) AS DATE) AS VARCHAR), 'active_users',
           count(DISTINCT customer_key)
    FROM active GROUP BY ALL
)
SELECT kpi, group_value, measure, CAST(value AS DECIMAL(28, 2)) AS value FROM figures
