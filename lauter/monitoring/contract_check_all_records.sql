SELECT run_id, n_pages, n_bad_pages, coalesce(records, 0) AS n_records, coalesce(violations, 0) AS n_violations,
    n_records > 0 AND n_violations = 0 AND n_bad_pages = 0 AS passed,
    coalesce(first_is_whole, false) AS first_record_passed
FROM (
    SELECT run_id, count(*) AS n_pages, count(*) FILTER (NOT good) AS n_bad_pages
    FROM responses WHERE is_last GROUP BY run_id
)
LEFT JOIN (
    SELECT run_id, count(*) AS records, count(*) FILTER (lacking <> []) AS violations,
        first(lacking = [] ORDER BY page, pos) AS first_is_whole
    FROM page_objects WHERE is_last GROUP BY run_id
) USING (run_id)
