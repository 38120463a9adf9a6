-- One place per user and time of collection.
-- needs: tag_delimited
SELECT user_id, collected_at, state_abbreviation AS place, user_country
FROM tag_delimited
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, collected_at ORDER BY state_abbreviation) = 1
