SELECT client, dwh_date AS run_date, user_id, object_id, access_right, object_type
FROM gold_access_merge WHERE dwh_date = (SELECT max(run_date) FROM workspace_scans)
