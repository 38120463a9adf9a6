-- needs: tag_delimited
SELECT period, 'mapped_msgs_' || period || '.csv' AS file_name, count(*) AS row_count, count(DISTINCT message_id) AS message_count
FROM tag_delimited
WHERE period BETWEEN '2020_12' AND '2022_11'
GROUP BY period
