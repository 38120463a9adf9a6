-- needs: match_spans, match_alias_city, place_columns
SELECT message_id, period, m.user_location, place_columns.*, via_alias
FROM messages AS m
JOIN (SELECT *, false AS via_alias FROM match_spans UNION ALL SELECT *, true FROM match_alias_city) AS h
    ON m.user_location IS NOT DISTINCT FROM h.user_location
JOIN place_columns ON state_abbreviation = place
