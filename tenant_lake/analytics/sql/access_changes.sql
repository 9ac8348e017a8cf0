WITH held AS (
    SELECT client, run_date, user_id, object_type, object_id,
           list_sort(list(DISTINCT coalesce(access_right, '(none)'))) AS rights
    FROM settled_entries GROUP BY ALL
), compared AS (
    SELECT c.client, c.run_date, previous_run_date, user_id, object_type, object_id,
           any_value(rights) FILTER (h.run_date = previous_run_date) AS before,
           any_value(rights) FILTER (h.run_date = c.run_date) AS after
    FROM snapshot_calendar c
    JOIN held h ON h.client = c.client AND h.run_date IN (c.run_date, previous_run_date)
    WHERE previous_run_date IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (before, after),
       CASE WHEN before IS NULL THEN 'granted' WHEN after IS NULL THEN 'revoked' ELSE 'changed' END
           AS change_kind,
       array_to_string(before, ',') AS old_rights, array_to_string(after, ',') AS new_rights
FROM compared WHERE before IS DISTINCT FROM after
