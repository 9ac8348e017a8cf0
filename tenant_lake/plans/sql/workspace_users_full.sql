-- A record is identified by the path, type and scalar value of everything in its non-null fields.
SELECT client, run_date, user_id AS graph_id, json_string(entry, '$.emailAddress') AS email_address,
       json_string(entry, '$.displayName') AS display_name, principal_type,
       json_string(entry, '$.groupUserAccessRight') AS group_right,
       (SELECT count(*)::INT FROM json_each(entry) WHERE type <> 'NULL') AS field_count
FROM (SELECT *, (SELECT list([fullkey, type, atom::VARCHAR] ORDER BY fullkey) FROM json_tree(entry)
                 WHERE type <> 'NULL' OR path <> '$') AS content
      FROM user_entries WHERE collection_name IS NULL)
QUALIFY row_number() OVER (PARTITION BY client, run_date, content) = 1
