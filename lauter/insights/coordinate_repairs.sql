WITH centres AS (
    SELECT country, state, city,
        quantile_disc(latitude::DOUBLE, 0.5) AS centre_lat, quantile_disc(longitude::DOUBLE, 0.5) AS centre_lon
    FROM located WHERE city IS NOT NULL GROUP BY ALL
),
listings AS (
    SELECT *, row_number() OVER () AS listing,
        try_cast(replace(latitude, ',', '.') AS DOUBLE) AS a, try_cast(replace(longitude, ',', '.') AS DOUBLE) AS b,
        (latitude, longitude) IN (SELECT (latitude, longitude) FROM located) AS is_located
    FROM silver
    WHERE regexp_full_match(latitude || ' ' || longitude, '-?[0-9]+([.,][0-9]+)? -?[0-9]+([.,][0-9]+)?')
),
plausible AS (
    SELECT readings.*, count(*) FILTER (turn = 1 AND is_located)
        OVER (PARTITION BY centres.country, centres.state, centres.city) AS n_witnesses
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS turn, unnest([a, b, -a, a]) AS lat, unnest([b, a, b, -b]) AS lon
        FROM listings
    ) AS readings
    JOIN centres ON readings.city = centres.city AND readings.state IS NOT DISTINCT FROM centres.state
        AND readings.country IS NOT DISTINCT FROM centres.country
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND cos(100 / 6371) <= sin(radians(lat)) * sin(radians(centre_lat))
        + cos(radians(lat)) * cos(radians(centre_lat)) * cos(radians(lon - centre_lon))
)
SELECT id, latitude, longitude, ['decimal_comma', 'swapped', 'latitude_sign', 'longitude_sign'][turn] AS mistake,
    lat, lon
FROM plausible
WHERE n_witnesses >= 3
QUALIFY turn = min(turn) OVER (PARTITION BY listing) AND (turn > 1 OR contains(latitude || longitude, ','))
