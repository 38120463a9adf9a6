-- needs: tag_delimited, text_mentions
SELECT user_country AS from_country, string_split(place, ',')[4] AS to_country,
    count(DISTINCT message_id) AS message_count, count(DISTINCT user_id) AS user_count
FROM tag_delimited JOIN text_mentions ON text = message
WHERE from_country <> '' AND to_country <> ''
GROUP BY ALL
