SELECT client, run_date, collection_name, object_id, len(attributes)::INT AS attribute_count
FROM attribute_sets
