SELECT *, total_cost::DOUBLE / nullif(viewer_count, 0) AS cost_per_viewer
FROM (
    SELECT client,
           (SELECT count(*) FROM current_trees WHERE client = t.client) AS workspace_count,
           (SELECT count(*) FROM current_artifacts
            WHERE client = t.client AND object_type = 'report') AS report_count,
           (SELECT count(DISTINCT user_id) FROM current_members WHERE client = t.client)
               AS member_count,
           (SELECT count(*) FROM recent_views WHERE client = t.client) AS view_count,
           (SELECT count(DISTINCT user_id) FROM recent_views WHERE client = t.client)
               AS viewer_count,
           (SELECT count(*) FROM current_artifacts SEMI JOIN recent_views USING (client, object_id)
            WHERE client = t.client AND object_type = 'report') AS reports_viewed,
           (SELECT coalesce(sum(cost), 0) FROM charges
            WHERE client = t.client AND usage_date BETWEEN '2024-02-12' AND '2024-03-11')
               AS total_cost
    FROM tenants t
)
