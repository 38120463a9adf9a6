-- needs: nearest_cities
SELECT message_id, period, city_id, user_city, user_admin2, user_admin1, user_country, distance_km
FROM messages JOIN nearest_cities USING (latitude, longitude)
