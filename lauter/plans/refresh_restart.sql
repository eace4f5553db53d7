SELECT 'bronze' AS layer, 1 AS finished_in, count(*) AS num_records, count(DISTINCT country) AS n_countries
FROM brewery_records
UNION ALL SELECT 'silver', 2, count(*), count(DISTINCT country) FROM silver
UNION ALL SELECT 'gold', 2, count(*), count(country) FROM (SELECT DISTINCT country FROM silver)
