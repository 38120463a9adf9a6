-- needs: tag_delimited
SELECT message_id, user_id, period, collected_at, user_location, state_abbreviation, user_city, user_admin2, user_admin1, user_country
FROM tag_delimited
