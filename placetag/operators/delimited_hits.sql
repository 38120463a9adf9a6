-- The first hit of the comma-based resolver, for the locations that have one.
-- needs: suffix_probes, prepare_gazetteer
SELECT user_location, dictionary, name AS matched_key, mapped_data AS place
FROM suffix_probes JOIN prepare_gazetteer USING (dictionary, name)
QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, coarse_rank) = 1
