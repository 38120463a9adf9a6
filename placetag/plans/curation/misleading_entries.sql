-- needs: delimited_hits, nearest_cities
WITH visits AS (
    SELECT dictionary, matched_key AS name, place, user_id, user_country AS country, ends_with(place, ',' || user_country) AS agrees
    FROM messages AS m
    JOIN nearest_cities USING (latitude, longitude)
    JOIN delimited_hits AS h ON m.user_location IS NOT DISTINCT FROM h.user_location
    WHERE user_id IS NOT NULL AND place IS NOT NULL AND distance_km <= 50
),
suggestions AS (
    SELECT dictionary, name, country AS suggested_country FROM visits WHERE NOT agrees GROUP BY dictionary, name, country
    QUALIFY row_number() OVER (PARTITION BY dictionary, name ORDER BY count(DISTINCT user_id) DESC, country) = 1
)
SELECT dictionary, name, place, count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (agrees) AS agreeing_users, suggested_country
FROM visits JOIN suggestions USING (dictionary, name)
GROUP BY ALL
HAVING user_count >= 2 AND agreeing_users < user_count / 2
