-- Each event as it was first delivered.
SELECT *, (creation_time AT TIME ZONE 'UTC')::DATE AS day
FROM activity_events
QUALIFY row_number() OVER (PARTITION BY client, event_id ORDER BY landed_at) = 1
