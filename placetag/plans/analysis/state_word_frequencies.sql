-- needs: user_home_place
WITH occurrences AS (
    SELECT user_country, user_admin1, user_id, lower(unnest(regexp_extract_all(message, '[\p{L}\p{N}_]+'))) AS word
    FROM (SELECT DISTINCT user_id, message_id, message FROM messages) JOIN user_home_place USING (user_id)
    WHERE user_country <> '' AND user_admin1 <> ''
),
frequencies AS (
    SELECT user_country, user_admin1, word, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS frequency,
        count(DISTINCT user_id) OVER (PARTITION BY user_country, user_admin1) AS state_users
    FROM occurrences
    GROUP BY user_country, user_admin1, user_id, word
)
SELECT user_country, user_admin1, word, count(*) AS user_count, sum(frequency / state_users) AS mean_frequency
FROM frequencies
GROUP BY ALL
