SELECT floor(lat * 10)::INT AS lat_cell, floor(lon * 10)::INT AS lon_cell,
    count(*) AS n_breweries, count(DISTINCT brewery_type) AS unique_types
FROM located
GROUP BY 1, 2
