SELECT source_id, first(probe_id ORDER BY turn) AS first_probe_id,
    min(probed_at) AS started_at, max(probed_at) AS last_failed_at,
    last(next_at ORDER BY turn) AS recovered_at, count(*) AS n_probes
FROM (
    SELECT *, row_number() OVER in_time AS turn, lead(probed_at) OVER in_time AS next_at,
        sum(healthy::INT) OVER in_time AS n_healthy
    FROM probe_verdicts
    WINDOW in_time AS (PARTITION BY source_id ORDER BY probed_at, probe_id)
)
WHERE NOT healthy
GROUP BY source_id, n_healthy
