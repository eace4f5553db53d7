SELECT field, list_contains($record_fields, field) AS declared,
    count(type) AS n_lines, count(*) FILTER (type = 'NULL') AS n_null,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
FROM (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM (
        SELECT unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS type FROM line_objects
        UNION ALL SELECT unnest(keys), NULL FROM required
    )
)
GROUP BY field
