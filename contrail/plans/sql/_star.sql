-- The star schema restated in DuckDB over the landed tables.
WITH
stg_order AS (
    SELECT order_id, customer_id, trip_id, CAST(price_eur AS DECIMAL(18, 2)) AS price_eur,
           seat_no, status, _loaded_at
    FROM order_feed
),
stg_trip AS (
    SELECT trip_id, origin_city, destination_city,
           TRY_CAST(airplane_id AS BIGINT) AS airplane_id,
           CASE WHEN length(regexp_replace(start_timestamp, 'Z$', '')) = 10
                THEN TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || ' 00:00:00' AS TIMESTAMP)
                ELSE TRY_CAST(replace(regexp_replace(start_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP)
           END AS start_timestamp,
           CASE WHEN length(regexp_replace(end_timestamp, 'Z$', '')) = 10
                THEN TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || ' 00:00:00' AS TIMESTAMP)
                ELSE TRY_CAST(replace(regexp_replace(end_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP)
           END AS end_timestamp,
           _loaded_at
    FROM trip_feed
),
specs AS (
    SELECT m.key AS manufacturer, mo.key AS airplane_model,
           TRY_CAST(json_extract(mo.value, '$.max_seats') AS INTEGER) AS max_seats,
           TRY_CAST(json_extract(mo.value, '$.max_weight') AS INTEGER) AS max_weight,
           TRY_CAST(json_extract(mo.value, '$.max_distance') AS INTEGER) AS max_distance,
           json_extract_string(mo.value, '$.engine_type') AS engine_type
    FROM (SELECT record FROM model_spec_feed WHERE json_valid(record) AND json_type(record) = 'OBJECT') f,
         json_each(f.record) m,
         json_each(m.value) mo
    WHERE json_type(m.value) = 'OBJECT' AND json_type(mo.value) = 'OBJECT'
),
dim_customer_v AS (
    SELECT md5(coalesce(CAST(c.customer_id AS VARCHAR), '')) AS customer_key,
           c.customer_id, c.name AS customer_name, c.email, c.phone_number,
           g.type AS customer_group_type, g.name AS customer_group_name, g.registry_number,
           coalesce(g.type, 'Individual') AS customer_type
    FROM customer_feed c
    LEFT JOIN customer_group_feed g ON g.id = c.customer_group_id
),
dim_aeroplane_v AS (
    SELECT md5(coalesce(CAST(p.airplane_id AS VARCHAR), '')) AS aeroplane_key,
           p.airplane_id AS aeroplane_id, p.manufacturer, p.airplane_model AS model_name,
           s.max_seats, s.max_weight AS max_weight_kg, s.max_distance AS max_distance_nm, s.engine_type,
           CASE WHEN s.max_seats < 20 THEN 'Private Jet'
                WHEN s.max_seats < 100 THEN 'Small Regional'
                WHEN s.max_seats < 250 THEN 'Medium Haul'
                ELSE 'Large Haul' END AS plane_size_category
    FROM aeroplane_feed p
    LEFT JOIN specs s ON s.manufacturer = p.manufacturer AND s.airplane_model = p.airplane_model
),
dim_location_v AS (
    SELECT md5(coalesce(x.city, '')) AS location_key, x.city, g.country, g.region, g.continent
    FROM (SELECT origin_city AS city FROM trip_feed UNION SELECT destination_city FROM trip_feed) x
    LEFT JOIN city_gazetteer g ON g.city = x.city
),
dim_trip_v AS (
    SELECT md5(coalesce(CAST(t.trip_id AS VARCHAR), '')) AS trip_key, t.trip_id, a.aeroplane_key,
           CASE WHEN t.origin_city IS NOT NULL THEN md5(t.origin_city) END AS origin_location_key,
           CASE WHEN t.destination_city IS NOT NULL THEN md5(t.destination_city) END AS destination_location_key,
           t.start_timestamp, t.end_timestamp,
           CAST(trunc((epoch_us(t.end_timestamp) - epoch_us(t.start_timestamp)) / 3600000000.0) AS BIGINT) AS duration_hours
    FROM stg_trip t
    LEFT JOIN dim_aeroplane_v a ON a.aeroplane_id = t.airplane_id
),
dim_trip_b AS (
    SELECT *, CASE WHEN duration_hours < 3 THEN 'Short Haul'
                   WHEN duration_hours < 8 THEN 'Medium Haul'
                   ELSE 'Long Haul' END AS trip_distance_category
    FROM dim_trip_v
),
fct AS (
    SELECT o.order_id, t.trip_key, c.customer_key, CAST(t.start_timestamp AS DATE) AS order_date,
           o.seat_no, o.status, o.price_eur, 1 AS num_orders,
           CASE WHEN o.price_eur < 500 THEN 'Low Cost'
                WHEN o.price_eur < 1500 THEN 'Standard'
                ELSE 'Premium' END AS price_category,
           o._loaded_at
    FROM stg_order o
    LEFT JOIN dim_trip_b t ON t.trip_id = o.trip_id
    LEFT JOIN dim_customer_v c ON c.customer_id = o.customer_id
)
