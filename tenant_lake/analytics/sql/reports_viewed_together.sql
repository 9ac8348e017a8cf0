WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY client, object_id) AS size
    FROM (SELECT DISTINCT client, object_id, user_id FROM report_views
          WHERE object_id IS NOT NULL AND user_id IS NOT NULL)
), pairs AS (
    SELECT client, a.object_id AS report_id, b.object_id AS other_report_id,
           count(*) AS shared_viewers, count(*) / (a.size + b.size - count(*)) AS overlap
    FROM audiences a JOIN audiences b USING (client, user_id)
    WHERE a.object_id <> b.object_id
    GROUP BY client, a.object_id, b.object_id, a.size, b.size HAVING count(*) >= 2
)
SELECT client, report_id,
       row_number() OVER (PARTITION BY client, report_id
                          ORDER BY overlap DESC, shared_viewers DESC, other_report_id)::INT
           AS partner_rank,
       other_report_id, shared_viewers, overlap
FROM pairs QUALIFY partner_rank <= 5
