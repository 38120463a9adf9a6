-- needs: user_home_place
WITH states AS (
    SELECT country, admin1, sum(coalesce(size, 0))::BIGINT AS population
    FROM (SELECT city, admin2, admin1, country, max(population) AS size FROM city_register WHERE admin1 <> '' GROUP BY ALL)
    GROUP BY ALL
)
SELECT country, admin1, population, count(user_id) AS user_count,
    CASE WHEN population > 0 THEN 100000 * count(user_id) / population END AS users_per_100k
FROM states LEFT JOIN user_home_place ON ends_with(home_place, ',' || admin1 || ',' || country)
GROUP BY country, admin1, population
