SELECT *, n_breweries - lag(n_breweries) OVER in_time AS breweries_change,
    unique_types - lag(unique_types) OVER in_time AS types_change
FROM (
    SELECT snapshot_date, country, count(row_id) AS n_breweries, count(DISTINCT brewery_type) AS unique_types
    FROM (
        SELECT * FROM silver_snapshots
        UNION ALL BY NAME
        SELECT country, unnest((SELECT list(snapshot_date) FROM calendar)) AS snapshot_date
        FROM (SELECT DISTINCT country FROM silver_snapshots)
    )
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY country ORDER BY snapshot_date)
