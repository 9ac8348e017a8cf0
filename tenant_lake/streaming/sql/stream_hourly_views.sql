SELECT client, workspace_id,
       date_trunc('hour', creation_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS view_count, max(creation_time) AS last_view
FROM timely_events WHERE activity = 'ViewReport' GROUP BY ALL
