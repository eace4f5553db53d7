SELECT to_timestamp(floor(epoch(probed_at) / 3600) * 3600) AS window_start,
    count(*) AS n_probes, count(*) FILTER (NOT healthy) AS n_failed,
    count(DISTINCT source_id) FILTER (NOT healthy) AS n_sources_failing, max(elapsed_ms) AS max_elapsed_ms
FROM probe_verdicts
GROUP BY 1
