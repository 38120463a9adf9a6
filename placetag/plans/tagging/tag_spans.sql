-- needs: span_hits, place_columns
SELECT m.*, place_columns.*
FROM messages AS m
JOIN span_hits AS h ON m.user_location IS NOT DISTINCT FROM h.user_location
JOIN place_columns ON state_abbreviation = place
