-- The report views of each due day that happened on that day.
SELECT p.client, activity_date, pos, record
FROM activity_refetch_plan p
JOIN chain_records r
  ON r.client = p.client AND endpoint = 'activities' AND request_key = activity_date::VARCHAR
WHERE reason = 'missing' AND json_string(record, '$.Activity') = 'ViewReport'
  AND json_string(record, '$.CreationTime') LIKE '____-__-__T%'
  AND (try_cast(json_string(record, '$.CreationTime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE
      = activity_date
