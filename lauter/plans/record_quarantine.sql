SELECT run_id, page, pos, object ->> 'id' AS id, array_to_string(lacking, ',') AS missing_keys
FROM page_objects
WHERE is_last AND lacking <> []
