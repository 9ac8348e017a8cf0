-- With documents_with_landed_trees as scan_documents.
SELECT * REPLACE (DATE '2024-03-11' AS run_date) FROM bronze_to_silver WHERE run_date = '9999-12-31'
