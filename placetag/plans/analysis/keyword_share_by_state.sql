-- needs: tag_delimited
SELECT period, user_country, user_admin1, count(DISTINCT message_id) AS message_count,
    count(DISTINCT message_id) FILTER (list_has_any(
        [lower(word) FOR word IN regexp_extract_all(message, '[\p{L}\p{N}_]+')], ['vaccine', 'vaccines', 'booster', 'dose']
    )) AS keyword_messages,
    keyword_messages / message_count AS share
FROM tag_delimited
WHERE user_country <> '' AND user_admin1 <> ''
GROUP BY period, user_country, user_admin1
