WITH RECURSIVE ties AS (
    SELECT l.client, unnest([l.workspace_id, a.workspace_id]) AS one,
           unnest([a.workspace_id, l.workspace_id]) AS other
    FROM lineage_links l JOIN current_artifacts a ON a.client = l.client AND object_id = upstream_id
), reach AS (
    SELECT client, workspace_id, workspace_id AS one FROM current_trees
    UNION
    SELECT client, workspace_id, other FROM reach JOIN ties USING (client, one)
)
SELECT client, workspace_id, min(one) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
