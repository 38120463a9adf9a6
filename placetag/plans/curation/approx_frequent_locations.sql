-- The summary only picks the candidates, which are then counted exactly.
-- needs: resolve_delimited
SELECT user_location, row_count AS row_estimate, place
FROM resolve_delimited
WHERE user_location IS NOT NULL AND row_count >= 0.0015::DOUBLE * (SELECT count(user_location) FROM messages)
