-- needs: suffix_probes, prepare_gazetteer, attach_place, place_columns
WITH hits AS (
    SELECT user_location, mapped_data FROM suffix_probes JOIN prepare_gazetteer USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, fine_rank) = 1
)
SELECT message_id, period, m.user_location, p.*, m.state_abbreviation IS DISTINCT FROM mapped_data AS differs
FROM attach_place AS m
JOIN hits ON m.user_location IS NOT DISTINCT FROM hits.user_location
JOIN place_columns AS p ON p.state_abbreviation = mapped_data
