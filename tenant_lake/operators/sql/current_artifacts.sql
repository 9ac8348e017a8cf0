SELECT * FROM settled_artifacts WHERE is_current
