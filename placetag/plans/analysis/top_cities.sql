-- needs: tag_delimited
SELECT user_country,
    row_number() OVER (PARTITION BY user_country ORDER BY user_count DESC, message_count DESC, place)::INTEGER AS rank_no,
    place, user_city, user_count, message_count
FROM (
    SELECT user_country, state_abbreviation AS place, user_city,
        count(DISTINCT user_id) AS user_count, count(DISTINCT message_id) AS message_count
    FROM tag_delimited
    WHERE user_city <> '' AND user_country <> ''
    GROUP BY ALL
)
QUALIFY rank_no <= 10
