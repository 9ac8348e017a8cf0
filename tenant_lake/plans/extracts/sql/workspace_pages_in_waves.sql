SELECT * FROM workspace_pages
