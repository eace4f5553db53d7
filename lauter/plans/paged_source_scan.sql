SELECT run_id, page, coalesce(n_attempts, 0) AS n_attempts, status, error,
    CASE WHEN response_id IS NULL THEN 'no_response'
        WHEN status IS NULL THEN 'transport_error'
        WHEN status >= 400 THEN 'http_error'
        WHEN NOT good THEN 'bad_body'
        ELSE 'ok' END AS outcome,
    CASE WHEN good THEN json_array_length(doc)::INT END AS n_records
FROM planned_pages
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY run_id, page) AS n_attempts FROM responses QUALIFY is_last
) USING (run_id, page)
