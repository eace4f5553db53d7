SELECT country, count(DISTINCT brewery_type) AS unique_types
FROM silver_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
GROUP BY country
