SELECT * EXCLUDE (is_last) FROM page_records
