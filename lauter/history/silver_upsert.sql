SELECT $record_columns, min(snapshot_date) OVER (PARTITION BY id) AS first_seen, snapshot_date AS last_seen,
    next_date IS NULL AS listed
FROM silver_snapshots JOIN calendar USING (snapshot_date)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, row_id DESC) = 1
