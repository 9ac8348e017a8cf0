WITH matched AS (
    SELECT *,
           regexp_extract(file_path, '^([^/]+)_(workspaces|workspace_content|datasources|'
               || 'activities|users|licensing|costs)_([0-9]{8})$',
               ['owner', 'dataset', 'day']) AS d,
           regexp_extract(file_path, '^logging/([0-9]{8})/([^/]+)\.json$', ['day', 'owner']) AS l,
           regexp_extract(file_path, '^([^/]+)_historical_costs$', 1) AS history_owner
    FROM lake_files WHERE NOT is_directory
), dated AS (
    SELECT *, try_strptime(concat(d.day, l.day), '%d%m%Y')::DATE AS file_date FROM matched
)
SELECT file_path,
       CASE WHEN history_owner <> '' THEN 'historical_costs' WHEN file_date IS NULL THEN 'unknown'
            WHEN l.owner <> '' THEN 'logging' ELSE d.dataset END AS dataset,
       if(file_date IS NULL, nullif(history_owner, ''), concat(d.owner, l.owner)) AS file_owner,
       file_date, size_bytes
FROM dated
