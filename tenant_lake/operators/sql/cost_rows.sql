WITH elements AS (
    SELECT client, subscription_id, file_kind, run_date, e.key::INT AS row_index,
           CASE WHEN file_kind <> 'silver' AND json_array_length(e.value) = 5 THEN e.value
                WHEN file_kind = 'silver'
                     AND list_sort(json_keys(e.value)) = ['0', '1', '2', '3', '4']
                THEN to_json(json_extract(e.value, ['$."0"', '$."1"', '$."2"', '$."3"', '$."4"']))
           END AS five
    FROM readable_cost_files, json_each(elements) e
), typed AS (
    SELECT *, try_cast(json_extract_string(five, '$[0]') AS DECIMAL(38, 12)) AS total_cost,
           CASE WHEN regexp_full_match(json_extract_string(five, '$[1]'), '[0-9]{8}')
                THEN try_strptime(json_extract_string(five, '$[1]'), '%Y%m%d')::DATE
           END AS usage_date
    FROM elements
)
SELECT client, subscription_id, file_kind, run_date, row_index, 'ok' AS status, total_cost,
       usage_date, json_string(five, '$[2]') AS resource_group,
       json_string(five, '$[3]') AS resource_type, json_string(five, '$[4]') AS meter_category
FROM typed WHERE total_cost IS NOT NULL AND usage_date IS NOT NULL
UNION ALL BY NAME
SELECT client, subscription_id, file_kind, run_date, row_index, 'bad_row' AS status
FROM typed WHERE total_cost IS NULL OR usage_date IS NULL
UNION ALL BY NAME
SELECT client, subscription_id, file_kind, run_date, 'bad_file' AS status
FROM cost_files ANTI JOIN readable_cost_files USING (client, subscription_id, file_kind, run_date)
