SELECT country, count(DISTINCT brewery_type) AS unique_types, snapshot_date
FROM silver_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
GROUP BY ALL
