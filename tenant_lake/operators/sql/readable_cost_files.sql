-- The cost files that have an array of rows.
SELECT client, subscription_id, file_kind, run_date,
       json_extract(try_cast(body AS JSON), if(file_kind = 'silver', '$', '$.properties.rows'))
           AS elements
FROM cost_files
WHERE json_type(elements) = 'ARRAY'
