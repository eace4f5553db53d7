SELECT source_id, strftime(make_timestamp(epoch_us(probed_at)), '%Y%m%d') AS check_date,
    count(*) AS n_probes, count(*) FILTER (NOT healthy) AS n_failed,
    count(*) FILTER (status IS NULL) AS n_unanswered, bool_and(healthy) AS healthy
FROM probe_verdicts
GROUP BY 1, 2
