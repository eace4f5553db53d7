SELECT source_id, field, drift, count(*) AS n_records, count(DISTINCT run_id) AS n_runs,
    min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (
    SELECT run_id, is_last, unnest(lacking) AS field, 'missing' AS drift FROM page_objects
    UNION ALL
    SELECT run_id, is_last,
        unnest(list_filter(list_distinct(json_keys(object)), lambda k: NOT list_contains(keys, k))), 'extra'
    FROM page_objects, required
)
JOIN load_runs USING (run_id)
WHERE is_last
GROUP BY source_id, field, drift
