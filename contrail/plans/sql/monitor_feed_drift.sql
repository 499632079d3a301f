WITH cells AS (
    SELECT 'order_feed' AS feed_name, column_name, load_month, value
    FROM (SELECT date_trunc('month', _loaded_at)::DATE AS load_month, COLUMNS(* EXCLUDE _loaded_at)::VARCHAR
          FROM order_feed WHERE _loaded_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_month)))
    UNION ALL
    SELECT 'trip_feed' AS feed_name, column_name, load_month, value
    FROM (SELECT date_trunc('month', _loaded_at)::DATE AS load_month, COLUMNS(* EXCLUDE _loaded_at)::VARCHAR
          FROM trip_feed WHERE _loaded_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_month)))
    UNION ALL
    SELECT 'customer_feed' AS feed_name, column_name, load_month, value
    FROM (SELECT date_trunc('month', _loaded_at)::DATE AS load_month, COLUMNS(* EXCLUDE _loaded_at)::VARCHAR
          FROM customer_feed WHERE _loaded_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_month)))
    UNION ALL
    SELECT 'customer_group_feed' AS feed_name, column_name, load_month, value
    FROM (SELECT date_trunc('month', _loaded_at)::DATE AS load_month, COLUMNS(* EXCLUDE _loaded_at)::VARCHAR
          FROM customer_group_feed WHERE _loaded_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_month)))
    UNION ALL
    SELECT 'aeroplane_feed' AS feed_name, column_name, load_month, value
    FROM (SELECT date_trunc('month', _loaded_at)::DATE AS load_month, COLUMNS(* EXCLUDE _loaded_at)::VARCHAR
          FROM aeroplane_feed WHERE _loaded_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_month)))
),
firsts AS (SELECT feed_name, column_name, value, min(load_month) AS first_month FROM cells WHERE value IS NOT NULL GROUP BY ALL),
monthly AS (
    SELECT feed_name, column_name, load_month, count(*) AS n_rows, 1 - count(value) / count(*) AS null_share,
           count(DISTINCT value) AS distinct_values,
           count(DISTINCT CASE WHEN first_month = load_month THEN value END) AS new_values
    FROM cells LEFT JOIN firsts USING (feed_name, column_name, value)
    GROUP BY ALL
)
SELECT feed_name, column_name, load_month, n_rows, null_share,
       lag(null_share) OVER (PARTITION BY feed_name, column_name ORDER BY load_month) AS previous_null_share,
       distinct_values, new_values
FROM monthly
