-- needs: tag_delimited
SELECT (4 - bit_count(grouping(user_country, user_admin1, user_admin2, user_city)))::INTEGER AS depth,
    user_country, user_admin1, user_admin2, user_city,
    count(*) AS row_count, count(DISTINCT message_id) AS message_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT message_id, user_id, user_city, coalesce(user_admin2, '') AS user_admin2, coalesce(user_admin1, '') AS user_admin1,
        coalesce(user_country, '') AS user_country
    FROM tag_delimited
)
GROUP BY ROLLUP (user_country, user_admin1, user_admin2, user_city)
HAVING count(*) > 0
