-- needs: unresolved_terms
SELECT period, row_number() OVER (PARTITION BY period ORDER BY user_count DESC, row_count DESC, term)::INTEGER AS rank_no,
    term, user_count, row_count
FROM (SELECT period, term, count(DISTINCT user_id) AS user_count, count(*) AS row_count FROM unresolved_terms GROUP BY ALL)
QUALIFY rank_no <= 20
