SELECT client, event_id, day AS activity_date, creation_time, landed_at, activity, user_id,
       workspace_id, object_id
FROM first_deliveries
