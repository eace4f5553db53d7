SELECT source_id, arg_min(run_id, age) FILTER (usable) AS loaded_run_id, max(started_at) FILTER (usable) AS loaded_at,
    coalesce(min(age) FILTER (usable), count(*)) AS runs_behind,
    (epoch_us((SELECT max(started_at) FROM load_runs)) - epoch_us(loaded_at)) / 3.6e9 AS hours_behind
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY started_at DESC, run_id DESC) - 1 AS age,
        run_id IN (SELECT run_id FROM complete_runs JOIN gating_probes USING (run_id) WHERE lacking = []) AS usable
    FROM load_runs
)
GROUP BY source_id
