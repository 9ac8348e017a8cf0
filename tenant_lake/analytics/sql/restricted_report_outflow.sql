SELECT e.client, user_id, e.object_id AS report_id,
       count(*) FILTER (activity = 'ExportReport') AS export_count,
       count(*) FILTER (activity = 'ShareReport') AS share_count,
       min(creation_time) AS first_time, max(creation_time) AS last_time
FROM first_deliveries e JOIN settled_artifacts a USING (client, object_id)
WHERE activity IN ('ExportReport', 'ShareReport') AND object_type = 'report'
  AND json_string(item, '$.sensitivity') = 'Restricted'
  AND a.run_date = (SELECT max(t.run_date) FROM scan_trees t
                    WHERE t.client = e.client AND t.run_date <= e.day)
GROUP BY ALL
