WITH places AS (SELECT country, state, city, count(*) AS n FROM silver GROUP BY ALL)
SELECT country, city, missing.n AS n_missing, count(known.state) AS n_candidates,
    first(known.state ORDER BY known.n DESC, known.state) AS filled_state, coalesce(max(known.n), 0) AS n_support
FROM (SELECT * FROM places WHERE state IS NULL AND country IS NOT NULL AND city IS NOT NULL) missing
LEFT JOIN (SELECT * FROM places WHERE state IS NOT NULL) known USING (country, city)
GROUP BY 1, 2, 3
