SELECT $record_columns, row_number() OVER (PARTITION BY id ORDER BY min(snapshot_date))::INT AS version,
    min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to
FROM (
    SELECT *, day_number - row_number() OVER (PARTITION BY $record_columns ORDER BY snapshot_date) AS stretch
    FROM standing_rows JOIN calendar USING (snapshot_date)
)
GROUP BY $record_columns, stretch
