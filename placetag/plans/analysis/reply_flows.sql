-- needs: tag_delimited, user_home_place
SELECT *, reply_count / sum(reply_count) OVER (PARTITION BY from_country) AS share
FROM (
    SELECT m.user_country AS from_country, nullif(home.user_country, '') AS to_country,
        count(DISTINCT message_id) AS reply_count, count(DISTINCT m.user_id) AS sender_count
    FROM tag_delimited AS m LEFT JOIN user_home_place AS home ON home.user_id = reply_to_user_id
    WHERE m.user_country <> '' AND m.user_id <> reply_to_user_id
    GROUP BY ALL
)
