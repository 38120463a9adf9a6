-- needs: prepare_gazetteer, dictionary_orders, delimited_hits
SELECT dictionary, name, mapped_data, count(message_id) AS row_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_location) AS spelling_count
FROM prepare_gazetteer
JOIN dictionary_orders USING (dictionary)
LEFT JOIN (
    SELECT m.*, dictionary, matched_key AS name
    FROM messages AS m JOIN delimited_hits AS h ON m.user_location IS NOT DISTINCT FROM h.user_location
) USING (dictionary, name)
WHERE name IS NOT NULL
GROUP BY ALL
