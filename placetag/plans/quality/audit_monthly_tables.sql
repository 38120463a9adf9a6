SELECT period, count(*) AS row_count, count(DISTINCT m) AS distinct_rows, count(DISTINCT m.message_id) AS message_count,
    count(DISTINCT m.message_id) FILTER (first_period < period) AS seen_earlier,
    count(*) FILTER (created_at < strptime(period, '%Y_%m')) AS late_rows,
    count(*) - count(created_at) AS undated_rows,
    count(*) - count(*) FILTER (regexp_matches(user_location, '[\p{L}\p{N}]')) AS no_location_rows
FROM messages AS m
JOIN (SELECT message_id AS id, min(period) AS first_period FROM messages GROUP BY id) ON id = m.message_id
GROUP BY period
