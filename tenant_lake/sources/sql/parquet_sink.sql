SELECT * FROM usage_records
