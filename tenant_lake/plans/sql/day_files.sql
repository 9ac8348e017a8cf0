-- Each version of a day file, with its elements if it is one JSON array, and whether it is the latest.
WITH named AS (
    SELECT *, regexp_extract(file_path, '^([^/]+)_(workspaces|workspace_content|activities)_([0-9]{8})$',
                             ['client', 'dataset', 'digits']) AS parts,
           try_cast(body AS JSON) AS content
    FROM bronze_files
)
SELECT parts.client, parts.dataset, try_strptime(parts.digits, '%d%m%Y')::DATE AS run_date,
       redelivered, redelivered = max(redelivered) OVER (PARTITION BY file_path) AS is_latest,
       CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS elements
FROM named WHERE run_date IS NOT NULL
