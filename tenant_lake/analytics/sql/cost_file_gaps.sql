WITH asked AS (
    SELECT client, subscription_id, file_kind, run_date,
           run_date - unnest(if(file_kind = 'daily', [1], range(365)))::INT AS day
    FROM cost_files WHERE file_kind IN ('daily', 'historical')
), missing AS (
    SELECT client, subscription_id,
           unnest(range(min(day), DATE '2024-03-11', INTERVAL 1 DAY))::DATE AS day
    FROM asked GROUP BY client, subscription_id
    EXCEPT
    SELECT client, subscription_id, day
    FROM asked SEMI JOIN readable_cost_files USING (client, subscription_id, file_kind, run_date)
    EXCEPT
    SELECT client, subscription_id, usage_date FROM cost_rows
)
SELECT client, subscription_id, min(day) AS first_missing, max(day) AS last_missing,
       count(*)::INT AS missing_days
FROM (SELECT *, row_number() OVER (PARTITION BY client, subscription_id ORDER BY day) AS number
      FROM missing)
GROUP BY client, subscription_id, day - number::INT
