-- needs: tag_delimited
SELECT user_id, home_place, user_admin1, user_country, home_messages, count(*) OVER (PARTITION BY user_id) AS place_count,
    home_messages / sum(home_messages) OVER (PARTITION BY user_id) AS home_share
FROM (
    SELECT user_id, state_abbreviation AS home_place, user_admin1, user_country,
        count(DISTINCT message_id) AS home_messages, max(collected_at) AS last_seen
    FROM tag_delimited
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY home_messages DESC, last_seen DESC, home_place) = 1
