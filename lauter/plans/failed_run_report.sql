SELECT run_id, m.source_id,
    CASE WHEN healthy IS NOT TRUE THEN 'health'
        WHEN lacking IS DISTINCT FROM [] THEN 'contract'
        WHEN outcome <> 'ok' THEN 'metadata'
        WHEN n > 0 THEN 'pages' END AS stage,
    CASE WHEN stage = 'pages' THEN n END AS n_failed_pages,
    CASE WHEN stage = 'pages' THEN lowest END AS first_failed_page
FROM run_metadata m
LEFT JOIN gating_probes USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n, min(page) AS lowest FROM failed_pages GROUP BY run_id) USING (run_id)
WHERE stage IS NOT NULL
