SELECT country, state, count(DISTINCT brewery_type) AS unique_types FROM silver GROUP BY ALL
