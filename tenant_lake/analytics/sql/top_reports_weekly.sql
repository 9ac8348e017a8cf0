WITH ranked AS (
    SELECT *, view_count / sum(view_count) OVER week AS view_share,
           row_number() OVER (week ORDER BY view_count DESC, report_id)::INT AS report_rank
    FROM (SELECT client, date_trunc('week', day)::DATE AS week_start, object_id AS report_id,
                 count(*) AS view_count
          FROM report_views WHERE object_id IS NOT NULL GROUP BY ALL)
    WINDOW week AS (PARTITION BY client, week_start)
)
SELECT r.client, r.week_start, r.report_rank, r.report_id, r.view_count, r.view_share,
       p.report_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p
  ON p.client = r.client AND p.report_id = r.report_id AND p.week_start = r.week_start - 7
WHERE r.report_rank <= 10
