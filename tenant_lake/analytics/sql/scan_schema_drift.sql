WITH counts AS (
    SELECT run_date, collection_name, f.key AS field_name,
           CASE WHEN f.type = 'VARCHAR' THEN 'string'
                WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(f.type) END AS json_type,
           count(*) AS artifact_count, count(DISTINCT client) AS client_count
    FROM collection_items, json_each(item) f WHERE object_id IS NOT NULL GROUP BY ALL
)
SELECT *, min(run_date) OVER (PARTITION BY collection_name, field_name, json_type) AS first_seen,
       count(nullif(json_type, 'null'))
           OVER (PARTITION BY run_date, collection_name, field_name) > 1
           AS is_mixed
FROM counts
