SELECT field, n_rows, n_rows - count(value) AS n_null,
    count(*) FILTER (trim(value, ' ') = '') AS n_blank,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS n_non_ascii,
    count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length
FROM (SELECT unnest(keys) AS field, (SELECT count(*) FROM brewery_records) AS n_rows FROM required)
LEFT JOIN (UNPIVOT brewery_records ON $record_columns INTO NAME field VALUE value) USING (field)
GROUP BY field, n_rows
