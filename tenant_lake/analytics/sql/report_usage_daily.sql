WITH reports AS (
    SELECT client, object_id, json_string(item, '$.name') AS report_name, workspace_id AS holder,
           json_string(tree, '$.name') AS workspace_name
    FROM current_artifacts JOIN current_trees USING (client, workspace_id)
    WHERE object_type = 'report'
)
SELECT client, day AS view_date, object_id AS report_id, report_name, holder AS workspace_id,
       workspace_name, count(*) AS view_count, count(DISTINCT user_id) AS viewer_count
FROM report_views LEFT JOIN reports USING (client, object_id) GROUP BY ALL
