WITH accounts AS (
    SELECT client, user_id,
           CASE WHEN is_disabled IS NULL THEN 'not_in_directory' WHEN is_disabled THEN 'disabled'
                WHEN user_type = 'Guest' THEN 'guest' END AS reason,
           count(DISTINCT workspace_id) FILTER (collection_name IS NULL) AS workspace_count,
           count(DISTINCT (object_type, object_id)) FILTER (collection_name IS NOT NULL)
               AS artifact_count
    FROM settled_entries
    JOIN complete_directories USING (client)
    LEFT JOIN directory_users USING (client, user_id)
    WHERE is_current AND principal_type = 'User' GROUP BY ALL
)
SELECT *, (SELECT max(creation_time) FROM first_deliveries
           WHERE client = a.client AND user_id = a.user_id) AS last_activity
FROM accounts a WHERE reason IS NOT NULL
