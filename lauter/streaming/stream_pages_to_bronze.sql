SELECT run_id, page, pos, response_id, $record_columns
FROM page_records
WHERE response_id IN (SELECT max(response_id) FROM responses WHERE good GROUP BY run_id, page)
