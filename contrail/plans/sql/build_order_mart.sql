-- The star's attributes over feeds cut to one row per id.
WITH
o AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST, status DESC NULLS LAST,
              seat_no DESC NULLS LAST, price_eur DESC NULLS LAST, trip_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
t AS (SELECT * FROM trip_feed WHERE trip_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY _loaded_at DESC NULLS LAST, end_timestamp DESC NULLS LAST,
              start_timestamp DESC NULLS LAST, airplane_id DESC NULLS LAST, destination_city DESC NULLS LAST,
              origin_city DESC NULLS LAST) = 1),
c AS (SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC NULLS LAST, phone_number DESC NULLS LAST,
              email DESC NULLS LAST, customer_group_id DESC NULLS LAST, name DESC NULLS LAST) = 1),
g AS (SELECT * FROM customer_group_feed WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS LAST, registry_number DESC NULLS LAST,
              name DESC NULLS LAST, type DESC NULLS LAST) = 1),
a AS (SELECT * FROM aeroplane_feed WHERE airplane_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY airplane_id ORDER BY _loaded_at DESC NULLS LAST, manufacturer DESC NULLS LAST,
              airplane_model DESC NULLS LAST) = 1),
specs AS (
    SELECT m.key AS manufacturer, mo.key AS airplane_model,
           TRY_CAST(json_extract(mo.value, '$.max_seats') AS INTEGER) AS max_seats
    FROM (SELECT * FROM model_spec_feed WHERE json_valid(record) AND json_type(record) = 'OBJECT') f,
         json_each(f.record) m, json_each(m.value) mo
    WHERE json_type(m.value) = 'OBJECT' AND json_type(mo.value) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY m.key, mo.key ORDER BY f.source_file DESC, f.line_no DESC) = 1
),
planes AS (
    SELECT a.airplane_id, CASE WHEN s.max_seats < 20 THEN 'Private Jet' WHEN s.max_seats < 100 THEN 'Small Regional'
                               WHEN s.max_seats < 250 THEN 'Medium Haul' ELSE 'Large Haul' END AS size
    FROM a LEFT JOIN specs s USING (manufacturer, airplane_model)
),
times AS (
    SELECT t.*, TRY_CAST(replace(replace(start_timestamp, 'Z', ''), 'T', ' ') AS TIMESTAMP) AS starts,
           TRY_CAST(replace(replace(end_timestamp, 'Z', ''), 'T', ' ') AS TIMESTAMP) AS ends
    FROM t
),
trips AS (
    SELECT t.trip_id, CAST(starts AS DATE) AS order_date, trunc((epoch_us(ends) - epoch_us(starts)) / 3600000000.0) AS hours,
           p.size, fc.country AS origin_country, tc.country AS destination_country
    FROM times t
    LEFT JOIN planes p ON p.airplane_id = TRY_CAST(t.airplane_id AS BIGINT)
    LEFT JOIN city_gazetteer fc ON fc.city = t.origin_city
    LEFT JOIN city_gazetteer tc ON tc.city = t.destination_city
),
priced AS (SELECT *, CAST(o.price_eur AS DECIMAL(18, 2)) AS price FROM o)
SELECT o.order_id, o.customer_id, o.trip_id, t.order_date, o.seat_no, o.status, o.price AS price_eur,
       CASE WHEN o.price < 500 THEN 'Low Cost' WHEN o.price < 1500 THEN 'Standard' ELSE 'Premium' END AS price_category,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(g.type, 'Individual') END AS customer_type,
       CASE WHEN t.trip_id IS NULL THEN NULL WHEN t.hours < 3 THEN 'Short Haul' WHEN t.hours < 8 THEN 'Medium Haul'
            ELSE 'Long Haul' END AS trip_distance_category,
       t.size AS plane_size_category, t.origin_country, t.destination_country, o._loaded_at
FROM priced o
LEFT JOIN trips t ON t.trip_id = o.trip_id
LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN g ON g.id = c.customer_group_id
