SELECT DISTINCT client, run_date, user_id AS graph_id,
       if(json_exists(entry, '$.emailAddress'), json_string(entry, '$.emailAddress'), '')
           AS email_address,
       if(json_exists(entry, '$.displayName'), json_string(entry, '$.displayName'), '')
           AS display_name
FROM user_entries WHERE collection_name IS NULL
