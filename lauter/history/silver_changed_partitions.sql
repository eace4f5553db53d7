SELECT snapshot_date, country, state, city,
    CASE WHEN sum(before) = 0 THEN 'create' WHEN sum(after) = 0 THEN 'drop' ELSE 'rewrite' END AS action,
    sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after
FROM (
    SELECT c.snapshot_date, $record_columns,
        count(*) FILTER (s.snapshot_date = previous_date) AS before,
        count(*) FILTER (s.snapshot_date = c.snapshot_date) AS after
    FROM calendar c JOIN silver_snapshots s ON s.snapshot_date IN (c.snapshot_date, previous_date)
    GROUP BY ALL
)
GROUP BY snapshot_date, country, state, city
HAVING bool_or(before <> after)
