WITH days AS (
    SELECT client, DATE '2024-03-11' - unnest(range(29))::INT AS activity_date
    FROM tenants WHERE list_contains(services, 'bi')
)
SELECT client, activity_date, if(file_path IS NULL, 'missing', 'partial') AS reason,
       row_number() OVER (PARTITION BY client ORDER BY activity_date DESC)::INT AS fetch_order
FROM days
LEFT JOIN lake_files
  ON NOT is_directory AND file_path = client || '_activities_' || strftime(activity_date, '%d%m%Y')
WHERE file_path IS NULL OR modified_at AT TIME ZONE 'UTC' < activity_date + 1
