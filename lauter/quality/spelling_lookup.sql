SELECT *, count(*) OVER (PARTITION BY field, normalized) AS n_spellings
FROM (SELECT field, value AS raw_value, $normalize(value) AS normalized, n_rows FROM spellings)
