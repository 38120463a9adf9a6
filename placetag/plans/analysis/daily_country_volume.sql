-- needs: tag_delimited
WITH dated AS (
    SELECT user_country, created_at::DATE AS created_day, message_id, user_id FROM tag_delimited
    WHERE user_country <> '' AND created_day BETWEEN DATE '2020-12-01' AND DATE '2022-11-30'
),
days AS (
    SELECT user_country, created_day, count(DISTINCT message_id) AS message_count, count(DISTINCT user_id) AS user_count
    FROM (
        SELECT user_country, DATE '2020-12-01' + unnest(range(730))::INTEGER AS created_day
        FROM (SELECT DISTINCT user_country FROM dated)
    )
    LEFT JOIN dated USING (user_country, created_day)
    GROUP BY ALL
)
SELECT *, avg(message_count) OVER (PARTITION BY user_country ORDER BY created_day ROWS 6 PRECEDING) AS mean_7d FROM days
