-- Every path of links that enters no node twice; it may return to where it began.
WITH RECURSIVE walk AS (
    SELECT client, upstream_id, downstream_id, [downstream_id] AS visited FROM lineage_links
    UNION
    SELECT w.client, w.upstream_id, l.downstream_id, list_append(visited, l.downstream_id)
    FROM walk w JOIN lineage_links l ON l.client = w.client AND l.upstream_id = w.downstream_id
    WHERE NOT list_contains(visited, l.downstream_id)
)
SELECT client, upstream_id, downstream_id, len(visited)::INT AS links FROM walk
