WITH RECURSIVE hub AS (
    SELECT origin_city AS city FROM trip_feed WHERE origin_city IS NOT NULL
    GROUP BY origin_city ORDER BY count(*) DESC, origin_city COLLATE "C" LIMIT 1
),
e AS (
    SELECT DISTINCT origin_city AS a, destination_city AS b FROM trip_feed
    WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
),
walk(city, hops) AS (
    SELECT city, 0 FROM hub
    UNION
    SELECT e.b, w.hops + 1 FROM walk w JOIN e ON e.a = w.city
    WHERE w.hops < (SELECT count(*) FROM (SELECT a FROM e UNION SELECT b FROM e))
)
SELECT city, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY city
