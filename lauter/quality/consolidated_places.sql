WITH repaired AS (
    SELECT listings.* REPLACE (
        coalesce(countries.suggestion, country) AS country,
        coalesce(states.suggestion, state) AS state,
        coalesce(cities.suggestion, city) AS city)
    FROM (SELECT * $silver_values, brewery_records.name AS raw_name FROM brewery_records) listings
    LEFT JOIN suggested_repairs countries ON countries.field = 'country' AND countries.damaged = country
    LEFT JOIN suggested_repairs states ON states.field = 'state' AND states.damaged = state
    LEFT JOIN suggested_repairs cities ON cities.field = 'city' AND cities.damaged = city
),
loosened AS (
    SELECT *, nullif($loosen(country), '') AS loose_country, nullif($loosen(state), '') AS given_state,
        nullif($loosen(city), '') AS loose_city
    FROM repaired
),
filled AS (
    SELECT *, CASE WHEN loose_country IS NOT NULL AND loose_city IS NOT NULL
            AND count(DISTINCT given_state) OVER same_city = 1
        THEN min(given_state) OVER same_city ELSE given_state END AS loose_state
    FROM loosened
    WINDOW same_city AS (PARTITION BY loose_country, loose_city)
),
counted AS (
    SELECT *, count(loose_country) OVER (PARTITION BY country) AS n_country,
        count(given_state) OVER (PARTITION BY loose_country, state) AS n_state,
        count(loose_city) OVER (PARTITION BY loose_country, loose_state, city) AS n_city
    FROM filled
)
SELECT $record_columns FROM (
    SELECT * REPLACE (
        raw_name AS name,
        arg_min(country, (-n_country, country)) FILTER (n_country > 0) OVER (PARTITION BY loose_country) AS country,
        arg_min(state, (-n_state, state)) FILTER (n_state > 0) OVER (PARTITION BY loose_country, loose_state) AS state,
        arg_min(city, (-n_city, city)) FILTER (n_city > 0)
            OVER (PARTITION BY loose_country, loose_state, loose_city) AS city)
    FROM counted
)
