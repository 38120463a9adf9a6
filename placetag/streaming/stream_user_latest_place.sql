-- needs: tag_delimited
SELECT user_id, first(state_abbreviation ORDER BY collected_at DESC, state_abbreviation) AS place,
    min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(*) AS tagged_rows
FROM tag_delimited
WHERE user_id IS NOT NULL
GROUP BY user_id
