-- needs: delimited_hits
SELECT m.*, place AS state_abbreviation
FROM messages AS m LEFT JOIN delimited_hits AS h ON m.user_location IS NOT DISTINCT FROM h.user_location
