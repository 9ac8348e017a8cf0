-- The first delivery of each event among those that landed within 30 days.
SELECT * FROM activity_events
WHERE landed_at <= creation_time + INTERVAL 720 HOURS
QUALIFY row_number() OVER (PARTITION BY client, event_id ORDER BY landed_at) = 1
