SELECT *, CASE WHEN subscription_id <> '' THEN
              if(EXISTS (SELECT 1 FROM lake_files
                         WHERE NOT is_directory AND contains(file_path, 'historical')
                           AND contains(file_path, subscription_id)), 'daily', 'historical')
          END AS pull_mode
FROM tenant_subscriptions
