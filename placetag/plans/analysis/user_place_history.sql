-- needs: place_observations
WITH marked AS (
    SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY user_id ORDER BY collected_at) AS begins FROM place_observations
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY collected_at)::INTEGER AS spell_no FROM marked)
SELECT user_id, spell_no, place, user_country, min(collected_at) AS valid_from,
    lead(min(collected_at)) OVER (PARTITION BY user_id ORDER BY spell_no) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY user_id, spell_no, place, user_country
