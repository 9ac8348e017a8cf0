SELECT client, upstream_id, downstream_id, min(links) AS hops
FROM lineage_paths WHERE upstream_id <> downstream_id GROUP BY ALL
