WITH RECURSIVE e AS (
    SELECT origin_city AS a, destination_city AS b FROM trip_feed
    WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
    UNION SELECT destination_city, origin_city FROM trip_feed
    WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
),
reach(city, other) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT r.city, e.b FROM reach r JOIN e ON e.a = r.other
),
comp AS (SELECT city, min(other COLLATE "C") AS component FROM reach GROUP BY city)
SELECT city, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
