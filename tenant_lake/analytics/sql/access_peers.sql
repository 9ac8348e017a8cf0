SELECT client, a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_workspaces,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM memberships a JOIN memberships b USING (client, workspace_id)
WHERE a.user_id < b.user_id AND a.size >= 2 AND b.size >= 2
GROUP BY client, a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
