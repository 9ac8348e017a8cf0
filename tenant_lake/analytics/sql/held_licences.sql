-- The distinct licences in each user's good lookup.
SELECT client, user_id, json_string(licence, '$.skuId') AS sku_id,
       min(json_string(licence, '$.skuPartNumber')) AS sku_name
FROM (SELECT *, unnest(licences) AS licence FROM good_lookups)
WHERE sku_id IS NOT NULL GROUP BY ALL
