WITH listings AS (
    SELECT id, snapshot_date, previous_date, next_date, [$record_columns] AS fields
    FROM standing_rows JOIN calendar USING (snapshot_date)
)
SELECT snapshot_date, id,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN
        array_to_string(list_filter($record_fields, lambda k, i: before[i] IS DISTINCT FROM after[i]), ',')
    END AS changed_fields
FROM (SELECT id, snapshot_date, fields AS after FROM listings WHERE previous_date IS NOT NULL)
FULL JOIN (SELECT id, next_date AS snapshot_date, fields AS before FROM listings WHERE next_date IS NOT NULL)
    USING (id, snapshot_date)
WHERE before IS DISTINCT FROM after
