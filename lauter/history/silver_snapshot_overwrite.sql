SELECT country, state, city,
    count(*) FILTER (next_date IS NOT NULL) AS rows_before, count(*) FILTER (next_date IS NULL) AS rows_after
FROM silver_snapshots JOIN calendar USING (snapshot_date)
WHERE day_number >= (SELECT max(day_number) - 1 FROM calendar)
GROUP BY ALL
