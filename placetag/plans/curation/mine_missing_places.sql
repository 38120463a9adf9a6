-- needs: delimited_hits, location_parts, dictionary_orders
WITH skipped AS (
    SELECT parts[-arity - 1] AS term, place AS parent_place, count(*) AS row_count, count(DISTINCT user_id) AS user_count
    FROM messages m
    JOIN delimited_hits h ON m.user_location IS NOT DISTINCT FROM h.user_location
    JOIN location_parts p ON m.user_location IS NOT DISTINCT FROM p.user_location
    JOIN dictionary_orders USING (dictionary)
    WHERE place IS NOT NULL AND len(parts) > arity AND parts[-arity - 1] <> ''
    GROUP BY ALL
),
cities AS (SELECT *, concat(city, ',', admin2, ',', admin1, ',', country) AS place FROM city_register)
SELECT skipped.*, count(city_id) OVER pair AS candidate_count, city_id, place AS suggested_place
FROM skipped LEFT JOIN cities ON lower(city) = term AND ends_with(place, ',' || ltrim(parent_place, ','))
WINDOW pair AS (PARTITION BY term, parent_place)
QUALIFY row_number() OVER (PARTITION BY term, parent_place ORDER BY population DESC NULLS LAST, city_id) = 1
