-- needs: attach_place, suffix_probes, apply_gazetteer_edits
WITH hits AS (
    SELECT user_location, mapped_data AS new_place FROM suffix_probes JOIN apply_gazetteer_edits USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, coarse_rank) = 1
)
SELECT message_id, period, m.user_location, state_abbreviation AS old_place, new_place,
    CASE WHEN old_place IS NULL THEN 'gained' WHEN new_place IS NULL THEN 'lost' ELSE 'moved' END AS effect
FROM attach_place AS m LEFT JOIN hits ON m.user_location IS NOT DISTINCT FROM hits.user_location
WHERE old_place IS DISTINCT FROM new_place
