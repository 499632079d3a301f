WITH loads AS (
    SELECT customer_id, _loaded_at, list_sort(list(DISTINCT {'n': name, 'g': customer_group_id, 'e': email, 'p': phone_number})) AS records
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND _loaded_at IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(records) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS previous
    FROM loads
    QUALIFY records IS DISTINCT FROM previous
),
periods AS (
    SELECT customer_id, unnest(records) AS r, _loaded_at AS valid_from, valid_to
    FROM (SELECT *, lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to FROM changes)
)
SELECT customer_id, r.n AS customer_name, r.g AS customer_group_id, r.e AS email, r.p AS phone_number,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
