WITH timed AS (
    SELECT DISTINCT *, (creation_time AT TIME ZONE 'UTC')::DATE AS activity_date,
           ((landed_at AT TIME ZONE 'UTC')::DATE - activity_date)::INT AS days_late,
           if(days_late BETWEEN 0 AND 28, 'accepted', 'outside') AS outcome
    FROM activity_events
)
SELECT client, event_id, landed_at, outcome, activity_date, days_late, creation_time, activity,
       user_id, workspace_id, object_id
FROM timed
QUALIFY outcome = 'outside'
     OR landed_at = min(landed_at) OVER (PARTITION BY client, event_id, activity_date, outcome)
