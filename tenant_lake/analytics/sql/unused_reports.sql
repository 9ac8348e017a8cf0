SELECT client, object_id AS report_id, a.workspace_id, json_string(item, '$.name') AS report_name,
       count(event_id) AS earlier_views, max(creation_time) AS last_view,
       (DATE '2024-03-11' - max(day))::INT AS idle_days
FROM current_artifacts a LEFT JOIN report_views USING (client, object_id)
WHERE object_type = 'report'
GROUP BY ALL HAVING coalesce(max(day) < '2024-02-12', true)
