SELECT client, pos, user_id, license_count FROM extract_directory_licenses WHERE license_count > 0
