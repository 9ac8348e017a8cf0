SELECT * FROM settled_trees WHERE is_current
