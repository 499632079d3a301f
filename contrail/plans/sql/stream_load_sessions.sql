WITH starts AS (
    SELECT _loaded_at, coalesce(_loaded_at - lag(_loaded_at) OVER (ORDER BY _loaded_at) > INTERVAL 12 HOURS, false) AS starts
    FROM order_feed WHERE _loaded_at IS NOT NULL
),
numbered AS (SELECT _loaded_at, count_if(starts) OVER (ORDER BY _loaded_at) AS session FROM starts)
SELECT min(_loaded_at) AS session_start, max(_loaded_at) AS session_end, count(*) AS n_records
FROM numbered GROUP BY session
