SELECT run_id, total_pages, count(received_at) AS n_received,
    CASE WHEN total_pages = 0 THEN started_at WHEN n_received = total_pages THEN max(received_at) END AS ready_at
FROM plans
LEFT JOIN (
    SELECT run_id, min(logged_at) AS received_at FROM responses SEMI JOIN planned_pages USING (run_id, page)
    WHERE good GROUP BY run_id, page
) USING (run_id)
GROUP BY run_id, total_pages, started_at
