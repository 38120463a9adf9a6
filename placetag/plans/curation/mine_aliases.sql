-- needs: unresolved_terms, nearest_cities
WITH near AS (
    SELECT term, user_id, city_id, user_city AS city, user_country AS country,
        count(DISTINCT user_id) OVER (PARTITION BY term) AS user_count
    FROM unresolved_terms JOIN nearest_cities USING (latitude, longitude)
    WHERE user_id IS NOT NULL AND distance_km <= 50
)
SELECT * FROM (SELECT term, city_id, city, country, count(DISTINCT user_id) AS support, user_count FROM near GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY support DESC, city_id) = 1 AND support >= 2 AND support > user_count / 2
