-- needs: prepare_gazetteer, attach_place, location_parts
WITH gaps AS (
    SELECT 'state' AS place_level, place, lower(string_split(place, ',')[3]) AS bare_name FROM (
        SELECT mapped_data AS place FROM prepare_gazetteer WHERE dictionary = 'state_country_mapping'
        EXCEPT SELECT mapped_data FROM prepare_gazetteer WHERE dictionary = 'state_mapping'
    )
    UNION ALL
    SELECT 'city', place, lower(string_split(place, ',')[1]) FROM (
        SELECT mapped_data AS place FROM prepare_gazetteer
        WHERE dictionary IN ('city_country_mapping', 'city_state_mapping', 'city_admin2_mapping', 'city_state_country_mapping')
        EXCEPT SELECT mapped_data FROM prepare_gazetteer WHERE dictionary = 'city_mapping_overall'
    )
),
lost AS (
    SELECT parts[1] AS part FROM attach_place JOIN location_parts USING (user_location)
    WHERE state_abbreviation IS NULL AND len(parts) = 1
)
SELECT place_level, place, bare_name, count(part) AS lost_rows
FROM gaps LEFT JOIN lost ON part = bare_name
WHERE place IS NOT NULL
GROUP BY ALL
