-- needs: tag_delimited
WITH cities AS (
    SELECT *, concat(city, ',', admin2, ',', admin1, ',', country) AS place
    FROM city_register
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY city_id) = 1
),
distances AS (
    SELECT country, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(c.latitude - m.latitude) / 2) ^ 2
        + cos(radians(m.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - m.longitude) / 2) ^ 2
    ))) AS km
    FROM tag_delimited AS m JOIN cities AS c ON place = state_abbreviation
    WHERE abs(m.latitude) <= 90 AND abs(m.longitude) <= 180 AND (m.latitude <> 0 OR m.longitude <> 0)
)
SELECT country, count(*) AS row_count, quantile_cont(km, 0.5) AS median_km, quantile_cont(km, 0.9) AS p90_km,
    count(*) FILTER (km <= 50) / count(*) AS near_share
FROM distances
GROUP BY country
