SELECT id, $fold(name) AS name, $fold(city) AS city, $fold(state) AS state, $fold(country) AS country
FROM (
    SELECT id, $normalize(name) AS name, $normalize(city) AS city,
        $normalize(state) AS state, $normalize(country) AS country
    FROM brewery_records
)
