SELECT level, country, state, city, count(DISTINCT brewery_type) AS unique_types, count(DISTINCT id) AS n_ids
FROM silver_by_level
GROUP BY ALL
