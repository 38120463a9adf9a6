-- needs: tag_delimited
SELECT user_country, created_at::DATE AS created_day, count(DISTINCT message_id) FILTER (NOT late) AS message_count,
    count(*) FILTER (late) AS late_rows
FROM (SELECT *, epoch_us(collected_at) - epoch_us(created_at) > 604800000000 AS late FROM tag_delimited)
WHERE user_country <> '' AND created_at IS NOT NULL
GROUP BY ALL
