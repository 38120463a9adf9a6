-- needs: tag_delimited
SELECT message_id, period, collected_at, user_location, state_abbreviation, copies
FROM (SELECT *, count(*) AS copies FROM tag_delimited GROUP BY ALL)
