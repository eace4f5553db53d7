SELECT field, value AS raw_value, try(decode(bytes)) AS repaired, n_rows
FROM (
    SELECT *, unhex(array_to_string(
        list_transform(string_split(value, ''), lambda c: lpad(hex(unicode(c)), 2, '0')), '')) AS bytes
    FROM spellings
    WHERE regexp_full_match(value, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*')
)
WHERE repaired IS NOT NULL
