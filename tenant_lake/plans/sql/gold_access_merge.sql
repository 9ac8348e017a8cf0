SELECT client, user_id, object_id, access_right, object_type, min(run_date) AS dwh_date
FROM user_access GROUP BY ALL
