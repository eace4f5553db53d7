SELECT country, state, city,
    row_number() OVER (PARTITION BY country, state ORDER BY n_breweries DESC, city)::INT AS position, n_breweries
FROM (
    SELECT country, state, city, count(DISTINCT id) AS n_breweries FROM silver
    WHERE id IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 3
