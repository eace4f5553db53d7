SELECT run_id, source_id, total, total_pages,
    coalesce(pages, 0) AS n_good_pages, coalesce(records, 0) AS n_records, coalesce(ids, 0) AS n_ids,
    n_good_pages = total_pages AND n_records = total AND n_ids = total AS balanced
FROM plans
LEFT JOIN (
    SELECT run_id, count(*) AS pages FROM responses SEMI JOIN planned_pages USING (run_id, page)
    WHERE is_last AND good GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS records, count(DISTINCT id) AS ids FROM planned_records GROUP BY run_id
) USING (run_id)
