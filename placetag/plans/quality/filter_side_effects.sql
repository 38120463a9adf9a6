-- needs: resolve_delimited, suffix_probes, normalize_gazetteer
WITH world AS (
    SELECT user_location, mapped_data AS world_place FROM suffix_probes JOIN normalize_gazetteer USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, coarse_rank) = 1
)
SELECT d.user_location, place AS study_place, world_place,
    CASE WHEN place IS NULL THEN 'dropped' WHEN world_place IS NULL THEN 'gained' ELSE 'moved' END AS effect, row_count
FROM resolve_delimited AS d LEFT JOIN world ON d.user_location IS NOT DISTINCT FROM world.user_location
WHERE place IS DISTINCT FROM world_place
