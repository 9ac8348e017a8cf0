WITH pairs AS (
    SELECT client, user_id, a.workspace_id AS workspace_a, b.workspace_id AS workspace_b
    FROM memberships a JOIN memberships b USING (client, user_id)
    WHERE a.workspace_id < b.workspace_id
    QUALIFY count(*) OVER (PARTITION BY client, workspace_a, workspace_b) >= 5
), held AS (
    SELECT *, NULL AS workspace_c FROM pairs
    UNION ALL
    SELECT pairs.*, workspace_id FROM pairs JOIN memberships USING (client, user_id)
    WHERE workspace_b < workspace_id
)
SELECT client, workspace_a, workspace_b, workspace_c, count(*) AS user_count,
       count(*) / any_value(users) AS support
FROM held
JOIN (SELECT client, count(DISTINCT user_id) AS users FROM memberships GROUP BY ALL) USING (client)
GROUP BY ALL HAVING count(*) >= 5
