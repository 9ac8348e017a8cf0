WITH fields AS (
    SELECT client, run_date, f.key AS column_name,
           CASE WHEN f.type = 'NULL' THEN NULL
                WHEN f.type = 'BOOLEAN' THEN 'boolean'
                WHEN f.type LIKE '%BIGINT' AND try_cast(f.value AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN f.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                ELSE 'string' END AS kind
    FROM listed_workspaces, json_each(record) f WHERE f.key NOT IN ('client', 'dwh_date')
), types AS (
    SELECT column_name,
           CASE WHEN min(kind) = max(kind) THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string'
           END AS column_type
    FROM fields GROUP BY ALL
), loads AS (
    SELECT client, run_date, count(*) AS row_count FROM listed_workspaces GROUP BY ALL
)
SELECT client, run_date AS dwh_date, column_name, column_type, row_count,
       count(kind) AS filled_count
FROM (SELECT *, unnest((SELECT list(types) FROM types), recursive := true) FROM loads)
LEFT JOIN fields USING (client, run_date, column_name)
GROUP BY ALL
