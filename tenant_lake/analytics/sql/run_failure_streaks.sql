WITH runs AS (
    SELECT client, process_name, run_date,
           count(*) FILTER (kind = 'ERROR' OR operation = 'ERROR') AS errors,
           row_number() OVER w AS run_no, lead(run_date) OVER w AS next_run
    FROM run_logs JOIN tenants USING (client)
    GROUP BY client, process_name, run_date
    WINDOW w AS (PARTITION BY client, process_name ORDER BY run_date)
)
SELECT client, process_name, min(run_date) AS first_failed, max(run_date) AS last_failed,
       count(*) AS failed_runs, sum(errors)::BIGINT AS error_entries,
       last(next_run ORDER BY run_date) AS recovered_on
FROM (SELECT *, run_no - row_number() OVER (PARTITION BY client, process_name ORDER BY run_date)
                    AS island
      FROM runs WHERE errors > 0)
GROUP BY client, process_name, island
