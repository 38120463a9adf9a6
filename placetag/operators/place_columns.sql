-- The five place columns of every place that a dictionary or an alias can give.
SELECT place AS state_abbreviation, fields[1] AS user_city, fields[2] AS user_admin2, fields[3] AS user_admin1, fields[4] AS user_country
FROM (
    SELECT place, string_split(place, ',') AS fields
    FROM (SELECT mapped_data AS place FROM gazetteer UNION SELECT city FROM city_aliases)
)
