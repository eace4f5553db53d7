WITH typed AS (SELECT * FROM silver WHERE brewery_type IS NOT NULL),
states AS (SELECT country, state, count(*) AS n_rows, histogram(brewery_type) AS by_type FROM typed GROUP BY ALL),
types AS (
    SELECT country, brewery_type, count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
    FROM typed GROUP BY country, brewery_type
)
SELECT s.country, state, brewery_type, coalesce(by_type[brewery_type], 0)::BIGINT AS n,
    n / n_rows AS state_share, country_share
FROM states s JOIN types t ON s.country IS NOT DISTINCT FROM t.country
