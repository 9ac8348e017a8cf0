WITH tables AS (
    SELECT client, object_id, unnest(json_extract(item, '$.tables[*]')) AS t
    FROM current_artifacts WHERE object_type = 'dataset'
), names AS (
    SELECT DISTINCT client, object_id,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN [json_string(t, '$.name'), json_string(c, '$.name')]] AS pair
    FROM (SELECT *, unnest(json_extract(t, '$.columns[*]')) AS c FROM tables)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY client, object_id) AS size
    FROM names WHERE list_count(pair) = 2
)
SELECT client, a.object_id AS dataset_a, b.object_id AS dataset_b, count(*) AS shared_columns,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (client, pair)
WHERE a.object_id < b.object_id
GROUP BY client, a.object_id, b.object_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
