-- Every artifact, with its string fields as a sorted list.
SELECT a.*,
       (SELECT list({'key': f.key, 'value': json_extract_string(f.value, '$')} ORDER BY f.key)
        FROM json_each(a.item) f WHERE f.type = 'VARCHAR') AS attributes
FROM collection_items a
WHERE object_id IS NOT NULL
