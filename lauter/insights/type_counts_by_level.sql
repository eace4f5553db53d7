SELECT level, country, state, city, brewery_type, count(*) AS n FROM silver_by_level GROUP BY ALL
