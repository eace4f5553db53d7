SELECT * FROM line_records
