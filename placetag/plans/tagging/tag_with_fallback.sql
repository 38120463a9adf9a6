-- needs: compare_resolvers, place_columns
SELECT message_id, period, m.user_location,
    CASE WHEN delimited_place IS NOT NULL THEN 'delimited' WHEN span_place IS NOT NULL THEN 'spans' ELSE 'none' END AS method,
    place_columns.*
FROM messages AS m
JOIN compare_resolvers AS c ON m.user_location IS NOT DISTINCT FROM c.user_location
LEFT JOIN place_columns ON state_abbreviation = coalesce(delimited_place, span_place)
