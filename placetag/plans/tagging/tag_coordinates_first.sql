-- needs: nearest_cities, tag_delimited
WITH near AS (SELECT * FROM nearest_cities WHERE distance_km <= 50)
SELECT message_id, period, user_location, 'coordinates' AS method, user_city, user_admin2, user_admin1, user_country
FROM messages JOIN near USING (latitude, longitude)
UNION ALL
SELECT message_id, period, user_location, 'profile', user_city, user_admin2, user_admin1, user_country
FROM tag_delimited ANTI JOIN near USING (latitude, longitude)
