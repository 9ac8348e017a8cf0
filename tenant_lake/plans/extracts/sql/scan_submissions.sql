SELECT client, batch_no, detail_level, scan_id FROM successful_calls
