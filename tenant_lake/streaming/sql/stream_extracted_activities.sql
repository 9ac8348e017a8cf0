WITH fetched AS (
    SELECT client, json_string(record, '$.Id') AS event_id, activity_date,
           try_cast(json_string(record, '$.CreationTime') AS TIMESTAMPTZ),
           json_string(record, '$.Activity'), json_string(record, '$.UserId'),
           json_string(record, '$.WorkspaceId'), json_string(record, '$.ObjectId')
    FROM landed_views WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY client, event_id ORDER BY activity_date, pos) = 1
)
SELECT * EXCLUDE (landed_at), false AS is_new FROM stream_activities_to_gold
UNION ALL
SELECT *, true FROM fetched ANTI JOIN first_deliveries USING (client, event_id)
