SELECT run_id, id, count(DISTINCT page) AS n_pages, count(*) AS n_records,
    min(page) AS first_page, max(page) AS last_page
FROM page_records
WHERE is_last AND id IS NOT NULL
GROUP BY run_id, id
HAVING n_pages > 1
