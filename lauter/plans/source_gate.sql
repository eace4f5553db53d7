SELECT probe_id, source_id, run_id, healthy,
    CASE WHEN healthy THEN strftime(make_timestamp(epoch_us(probed_at)), '%Y%m%d') END AS check_date,
    CASE WHEN lacking = [] THEN '' ELSE array_to_string(lacking, ',') END AS missing_keys,
    coalesce(lacking = [], false) AS passed
FROM probe_verdicts
