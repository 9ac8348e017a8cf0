-- Each page once, with its records and whether it is good and asks for another.
WITH parsed AS (
    SELECT DISTINCT *, try_cast(body AS JSON) AS page,
           if(endpoint = 'activities', '$.activityEventEntities', '$.value') AS path
    FROM api_pages
), listed AS (
    SELECT *, coalesce(error_text IS NULL AND json_type(page) = 'OBJECT', false) AS is_good,
           coalesce(json_extract(json_extract(page, path), '$[*]'), []) AS records
    FROM parsed
)
SELECT *, is_good AND coalesce(CASE endpoint
              WHEN 'workspaces' THEN len(records) = coalesce(page_size, 500)
              WHEN 'users' THEN list_contains(json_keys(page), '@odata.nextLink')
              WHEN 'activities' THEN json_string(page, '$.continuationToken') <> ''
          END, false) AS asks
FROM listed
