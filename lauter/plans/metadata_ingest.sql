SELECT run_id, m.source_id, m.outcome, p.total, p.page, p.per_page, p.total_pages
FROM run_metadata m LEFT JOIN plans p USING (run_id)
