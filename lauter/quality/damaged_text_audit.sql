SELECT field, value, contains(value, chr(65533)) AS undecoded, regexp_matches(value, '[\x80-\x9F]') AS control,
    regexp_matches(value, '[\x{A0}\x{3000}]|^_|_$') AS odd_space, count(*) AS n_rows
FROM (UNPIVOT silver ON name, city, state, country INTO NAME field VALUE value)
WHERE undecoded OR control OR odd_space
GROUP BY field, value
