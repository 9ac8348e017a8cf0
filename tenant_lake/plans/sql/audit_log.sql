WITH entries AS (
    SELECT *, log_date || ' ' || log_time AS stamp,
           try_strptime(log_date || ' ' || log_time, '%d-%m-%Y %H:%M:%S') AS moment,
           operation IN ('DEBUG', 'INFO', 'ERROR')
               AND coalesce(kind, '') NOT IN ('DEBUG', 'INFO', 'ERROR') AS is_swapped
    FROM run_logs
)
SELECT process_name, run_date, client,
       CASE WHEN strftime(moment, '%d-%m-%Y %H:%M:%S') = stamp THEN moment AT TIME ZONE 'UTC' END
           AS logged_at,
       if(is_swapped, e.kind, e.operation) AS operation,
       if(is_swapped, e.operation, e.kind) AS kind,
       log_text
FROM entries e
WHERE if(is_swapped, e.operation, e.kind) IS DISTINCT FROM 'DEBUG'
