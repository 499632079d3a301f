WITH cities AS (
    SELECT unnest(list_distinct([origin_city, destination_city])) AS city FROM trip_feed
),
unplaced AS (
    SELECT city, count(*) AS trip_rows FROM cities
    WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM city_gazetteer) GROUP BY city
),
plain AS (SELECT *, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS name FROM unplaced),
known AS (SELECT *, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS name FROM city_gazetteer),
compared AS (
    SELECT p.city, min((levenshtein(p.name, k.name), k.city, k.country)) AS best
    FROM plain p JOIN known k ON levenshtein(p.name, k.name) <= length(p.name) // 5
    GROUP BY p.city
)
SELECT u.city, u.trip_rows, best[2] AS matched_city, best[3] AS country, best[1] AS distance
FROM unplaced u LEFT JOIN compared c ON c.city = u.city
