SELECT * FROM (
    SELECT *,
           (SELECT min(run_date) FROM user_entries
            WHERE collection_name IS NULL AND client = m.client AND workspace_id = m.workspace_id
              AND user_id = m.user_id) AS member_since,
           (SELECT max(creation_time) FROM first_deliveries
            WHERE client = m.client AND workspace_id = m.workspace_id AND user_id = m.user_id)
               AS last_activity
    FROM (SELECT DISTINCT client, workspace_id, user_id FROM current_members
          WHERE principal_type = 'User') m
)
WHERE member_since < '2024-02-12'
  AND (last_activity IS NULL OR last_activity < TIMESTAMPTZ '2024-02-12 00:00:00+00')
