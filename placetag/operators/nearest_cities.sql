-- The nearest city of every valid point in the messages, found by measuring the way to all cities.
WITH points AS (
    SELECT DISTINCT latitude, longitude FROM messages
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
distances AS (
    SELECT p.latitude, p.longitude, c.city_id, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(c.latitude - p.latitude) / 2) ^ 2
        + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - p.longitude) / 2) ^ 2
    ))) AS distance_km
    FROM points AS p, city_register AS c
    WHERE abs(c.latitude) <= 90 AND abs(c.longitude) <= 180 AND (c.latitude <> 0 OR c.longitude <> 0)
),
nearest AS (
    SELECT latitude, longitude, arg_min(city_id, (round(distance_km, 8), city_id)) AS city_id, min(distance_km) AS distance_km
    FROM distances GROUP BY latitude, longitude
)
SELECT nearest.*, city AS user_city, coalesce(admin2, '') AS user_admin2, coalesce(admin1, '') AS user_admin1, country AS user_country
FROM nearest JOIN city_register USING (city_id)
