-- needs: tag_delimited
SELECT (
        SELECT arg_max(country, length(country)) FROM country_lists
        WHERE list_name = 'study' AND country <> '' AND ends_with(state_abbreviation, ',' || country)
    ) AS table_country,
    message_id, user_id, period, message, user_location, state_abbreviation, user_city, user_admin2, user_admin1, user_country
FROM tag_delimited
