-- The best hit of the word-span resolver, for the locations that have one.
-- needs: location_spans, span_entries
SELECT user_location, dictionary, name AS matched_key, folded, first_word, last_word, place, fine_rank > 11 AS via_alias
FROM location_spans JOIN span_entries ON span = name
QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY fine_rank, folded, last_word DESC, first_word) = 1
