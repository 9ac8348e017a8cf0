SELECT client, event_id, creation_time, day, user_id, workspace_id, object_id, extra_json
FROM first_deliveries WHERE activity = 'ViewReport'
