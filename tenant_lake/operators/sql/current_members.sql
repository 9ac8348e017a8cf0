SELECT * FROM settled_entries WHERE is_current AND collection_name IS NULL
