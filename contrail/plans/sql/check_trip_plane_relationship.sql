SELECT TRY_CAST(t.airplane_id AS BIGINT) AS airplane_id, count(*) AS n_records
FROM trip_feed t
WHERE TRY_CAST(t.airplane_id AS BIGINT) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM aeroplane_feed a WHERE a.airplane_id = TRY_CAST(t.airplane_id AS BIGINT))
GROUP BY 1
