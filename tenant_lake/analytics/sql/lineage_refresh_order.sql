WITH nodes AS (
    SELECT DISTINCT client, object_id FROM current_artifacts
), paths AS (
    SELECT p.client, downstream_id AS object_id, links,
           bool_or(upstream_id = downstream_id) OVER (PARTITION BY p.client, upstream_id)
               AS from_cycle
    FROM lineage_paths p JOIN nodes n ON n.client = p.client AND n.object_id = upstream_id
)
SELECT client, object_id, if(bool_or(from_cycle), NULL, coalesce(max(links), 0)) AS refresh_wave,
       coalesce(bool_or(from_cycle), false) AS is_blocked
FROM nodes LEFT JOIN paths USING (client, object_id) GROUP BY ALL
