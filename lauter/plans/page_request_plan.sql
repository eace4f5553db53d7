SELECT run_id, page, per_page, least(per_page, total - (page - 1) * per_page) AS expected_records
FROM planned_pages
