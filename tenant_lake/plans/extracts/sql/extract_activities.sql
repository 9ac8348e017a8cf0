SELECT p.client, p.activity_date, if(records_read IS NULL, 'failed', 'landed') AS status,
       records_read,
       CASE WHEN records_read IS NOT NULL THEN
           (SELECT count(*) FROM landed_views v
            WHERE v.client = p.client AND v.activity_date = p.activity_date)
       END AS views_landed
FROM activity_refetch_plan p
LEFT JOIN page_chain_audit c
  ON c.client = p.client AND endpoint = 'activities' AND request_key = activity_date::VARCHAR
 AND c.status = 'complete'
WHERE reason = 'missing'
