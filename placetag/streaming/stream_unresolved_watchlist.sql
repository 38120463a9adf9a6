-- needs: unresolved_terms
SELECT term, min(arrival) AS first_seen, list(arrival ORDER BY arrival)[3] AS alerted_at
FROM (SELECT term, user_id, min(collected_at) AS arrival FROM unresolved_terms WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY term
HAVING count(*) >= 3
