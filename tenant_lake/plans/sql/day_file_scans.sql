SELECT client, run_date, pos, record::VARCHAR AS doc
FROM day_file_records WHERE dataset = 'workspace_content'
