SELECT country, state, city, count(*) AS n_located, centre_lat, centre_lon,
    count(*) FILTER (
        sin(radians(lat)) * sin(radians(centre_lat))
        + cos(radians(lat)) * cos(radians(centre_lat)) * cos(radians(lon - centre_lon)) < cos(100 / 6371)
    ) AS n_far
FROM (
    SELECT *, quantile_disc(latitude::DOUBLE, 0.5) OVER place AS centre_lat,
        quantile_disc(longitude::DOUBLE, 0.5) OVER place AS centre_lon
    FROM located WHERE city IS NOT NULL
    WINDOW place AS (PARTITION BY country, state, city)
)
GROUP BY country, state, city, centre_lat, centre_lon
