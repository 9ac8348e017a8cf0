-- The user entries of settled trees and artifacts.
SELECT e.*, t.is_current
FROM user_entries e JOIN settled_trees t USING (client, run_date, pos)
WHERE collection_name IS NULL
UNION ALL
SELECT e.*, a.is_current
FROM user_entries e
JOIN settled_artifacts a USING (client, run_date, pos, collection_name, item_index)
