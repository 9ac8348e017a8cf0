SELECT * FROM activity_events WHERE (creation_time AT TIME ZONE 'UTC')::DATE = '2024-03-10'
