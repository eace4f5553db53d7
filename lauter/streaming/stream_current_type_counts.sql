SELECT country, brewery_type, count(*) AS n
FROM (
    SELECT * FROM silver_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, row_id DESC) = 1
)
GROUP BY ALL
