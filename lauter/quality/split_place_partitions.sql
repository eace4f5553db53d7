SELECT country, state, city, n_rows,
    first(country) OVER alike AS main_country,
    first(state) OVER alike AS main_state,
    first(city) OVER alike AS main_city
FROM (SELECT country, state, city, count(*) AS n_rows FROM silver GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY $loosen(country), $loosen(state), $loosen(city) ORDER BY n_rows DESC, country, state, city
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY count(*) OVER alike > 1
