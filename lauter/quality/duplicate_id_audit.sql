SELECT id, n_rows, len(versions) AS n_versions,
    coalesce(array_to_string(list_filter(keys, lambda k, i:
        len(list_filter(versions, lambda v: v[i] IS DISTINCT FROM versions[1][i])) > 0), ','), '') AS differing_fields
FROM (
    SELECT id, count(*) AS n_rows, list(DISTINCT [$record_columns]) AS versions
    FROM brewery_records WHERE id IS NOT NULL GROUP BY id HAVING n_rows > 1
), required
