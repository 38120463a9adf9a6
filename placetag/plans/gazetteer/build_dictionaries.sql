WITH cities AS (
    SELECT *, concat(city, ',', admin2, ',', admin1, ',', country) AS in_city, concat(',', admin2, ',', admin1, ',', country) AS in_district,
        concat(',,', admin1, ',', country) AS in_state, unnest([country, country_code]) AS country_or_code
    FROM city_register
),
offers AS (
    SELECT city_id, population, unnest([
        {'dictionary': 'country_mapping', 'levels': [country], 'place': ',,,' || country},
        {'dictionary': 'state_mapping', 'levels': [admin1], 'place': in_state},
        {'dictionary': 'city_mapping_overall', 'levels': [city], 'place': in_city},
        {'dictionary': 'state_country_mapping', 'levels': [admin1, country_or_code], 'place': in_state},
        {'dictionary': 'district_country_mapping', 'levels': [admin2, country_or_code], 'place': in_district},
        {'dictionary': 'district_state_mapping', 'levels': [admin2, admin1], 'place': in_district},
        {'dictionary': 'city_country_mapping', 'levels': [city, country_or_code], 'place': in_city},
        {'dictionary': 'city_state_mapping', 'levels': [city, admin1], 'place': in_city},
        {'dictionary': 'city_admin2_mapping', 'levels': [city, admin2], 'place': in_city},
        {'dictionary': 'district_state_country_mapping', 'levels': [admin2, admin1, country_or_code], 'place': in_district},
        {'dictionary': 'city_state_country_mapping', 'levels': [city, admin1, country_or_code], 'place': in_city}
    ]) AS offer
    FROM cities
)
SELECT offer.dictionary AS dictionary, lower(array_to_string(offer.levels, ' ')) AS name,
    first(offer.place ORDER BY population DESC NULLS LAST, city_id) AS mapped_data, count(DISTINCT offer.place) AS candidate_count
FROM offers
WHERE list_count(offer.levels) = len(offer.levels) AND NOT list_contains(offer.levels, '')
GROUP BY 1, 2
