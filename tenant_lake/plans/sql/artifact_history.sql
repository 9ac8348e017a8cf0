WITH islands AS (
    SELECT *, snapshot_no - row_number() OVER (
                  PARTITION BY client, object_type, object_id, workspace_id, attributes
                  ORDER BY run_date) AS island
    FROM settled_artifacts JOIN snapshot_calendar USING (client, run_date)
)
SELECT client, object_type, object_id,
       row_number() OVER (PARTITION BY client, object_type, object_id ORDER BY min(run_date))::INT
           AS version_no,
       workspace_id, map_from_entries(attributes)['name'] AS artifact_name,
       min(run_date) AS valid_from, last(next_run_date ORDER BY run_date) AS valid_to
FROM islands
GROUP BY client, object_type, object_id, workspace_id, attributes, island
