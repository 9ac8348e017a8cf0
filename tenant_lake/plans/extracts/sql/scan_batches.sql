SELECT client, (n // 100)::INT AS batch_no, count(*) AS workspaces_asked,
       arg_min(id, n) AS first_id, arg_max(id, n) AS last_id
FROM (SELECT *, row_number() OVER (PARTITION BY client ORDER BY pos) - 1 AS n FROM workspace_ids)
GROUP BY ALL
