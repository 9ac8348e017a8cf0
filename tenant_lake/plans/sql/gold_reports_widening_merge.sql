SELECT client, source_id AS report_id, run_date AS dwh_date,
       map_from_entries(attributes)['name'] AS report_name,
       map_from_entries(attributes)['size'] AS size_text,
       map_from_entries(attributes)['sensitivity'] AS sensitivity,
       len(attributes)::INT AS attribute_count
FROM attribute_sets WHERE collection_name = 'reports'
QUALIFY run_date = min(run_date) OVER (PARTITION BY client, source_id)
