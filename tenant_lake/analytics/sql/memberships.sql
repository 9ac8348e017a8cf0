-- The distinct current memberships, with the number of workspaces of their user.
SELECT *, count(*) OVER (PARTITION BY client, user_id) AS size
FROM (SELECT DISTINCT client, user_id, workspace_id FROM current_members)
