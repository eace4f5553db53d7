SELECT country,
    CASE WHEN coalesce(latitude, '') = '' OR coalesce(longitude, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(latitude || ' ' || longitude, '-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?')
            THEN 'malformed'
        WHEN (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'out_of_range'
        WHEN lat = 0 AND lon = 0 THEN 'zero'
        ELSE 'ok' END AS verdict,
    count(*) AS n_rows
FROM (
    SELECT *, try_cast(latitude AS DECIMAL(38, 30)) AS lat, try_cast(longitude AS DECIMAL(38, 30)) AS lon FROM silver
)
GROUP BY 1, 2
