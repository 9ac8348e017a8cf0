SELECT client, run_date, collection_name, object_id, a.key AS attribute_name,
       a.value AS attribute_value
FROM (SELECT *, unnest(attributes) AS a FROM scan_artifacts)
