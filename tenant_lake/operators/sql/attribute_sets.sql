-- The distinct attribute sets of each collection in each snapshot.
SELECT DISTINCT client, run_date, collection_name, object_id,
       json_string(item, '$.id') AS source_id, attributes
FROM scan_artifacts
