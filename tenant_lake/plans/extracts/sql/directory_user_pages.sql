SELECT client, pos, user_id, display_name FROM extract_directory_licenses
