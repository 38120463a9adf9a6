-- needs: span_hits, place_columns
SELECT message_id, period, m.user_location, CASE WHEN place IS NULL THEN 'unresolved' ELSE 'tagged' END AS destination, place_columns.*
FROM messages AS m
LEFT JOIN span_hits AS h ON m.user_location IS NOT DISTINCT FROM h.user_location
LEFT JOIN place_columns ON state_abbreviation = place
