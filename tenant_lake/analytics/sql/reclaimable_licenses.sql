WITH admins AS (
    SELECT client, list(DISTINCT user_id) AS names
    FROM current_members WHERE access_right = 'Admin' GROUP BY client, workspace_id
), seen AS (
    SELECT client, user_id, max(creation_time) AS last_activity, max(day) AS last_day
    FROM first_deliveries GROUP BY ALL
)
SELECT client, user_id, sku_id, sku_name,
       CASE WHEN is_disabled THEN 'disabled' WHEN last_day IS NULL THEN 'never_active'
            WHEN last_day < '2024-02-12' THEN 'idle' END AS reason,
       last_activity,
       (SELECT count(*) FROM admins a WHERE a.client = h.client AND names = [h.user_id])
           AS sole_admin_of
FROM held_licences h JOIN directory_users USING (client, user_id)
LEFT JOIN seen USING (client, user_id)
WHERE reason IS NOT NULL
