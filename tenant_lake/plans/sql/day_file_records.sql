-- The objects in the files of sound tenant days. A client's code is led by 1 for its files as they
-- first landed, and by 2 for their latest versions.
WITH passes AS (
    SELECT * REPLACE ('1' || client AS client) FROM day_files WHERE NOT redelivered
    UNION ALL SELECT * REPLACE ('2' || client AS client) FROM day_files WHERE is_latest
), sound AS (
    SELECT * FROM passes QUALIFY bool_and(elements IS NOT NULL) OVER (PARTITION BY client, run_date)
)
SELECT * FROM (SELECT client, dataset, run_date, generate_subscripts(elements, 1) AS pos,
                      unnest(elements) AS record
               FROM sound)
WHERE json_type(record) = 'OBJECT'
