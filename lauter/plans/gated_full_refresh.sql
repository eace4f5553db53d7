SELECT nullif($normalize(country), '') AS country,
    count(DISTINCT brewery_type) AS unique_types, count(*) AS n_records
FROM planned_records
WHERE run_id IN (
    SELECT arg_max(run_id, (started_at, run_id)) FROM complete_runs
    WHERE run_id IN (SELECT run_id FROM gating_probes WHERE lacking = [])
    GROUP BY source_id
)
GROUP BY 1
