SELECT client, e.event_id AS export_id, v.event_id AS view_id, user_id, object_id AS report_id,
       e.creation_time AS export_time, v.creation_time AS view_time
FROM timely_events e JOIN timely_events v USING (client, user_id, object_id)
WHERE e.activity = 'ExportReport' AND v.activity = 'ViewReport'
  AND v.creation_time BETWEEN e.creation_time - INTERVAL 30 MINUTES AND e.creation_time
