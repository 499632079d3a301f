SELECT trip_id, 'start_timestamp' AS check_column, start_timestamp AS value FROM trip_feed
WHERE start_timestamp IS NOT NULL
  AND NOT regexp_full_match(start_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
UNION ALL
SELECT trip_id, 'end_timestamp', end_timestamp FROM trip_feed
WHERE end_timestamp IS NOT NULL
  AND NOT regexp_full_match(end_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
