-- needs: match_alias, location_spans, span_entries
WITH first_hop AS (
    SELECT s.user_location, e.dictionary, fine_rank, name AS matched_key, regexp_extract_all(e.place, '[\p{L}\p{N}_]+') AS words
    FROM location_spans AS s
    JOIN match_alias AS a ON a.user_location IS NOT DISTINCT FROM s.user_location
    JOIN span_entries AS e ON span = name AND fine_rank > 11 AND NOT folded
    QUALIFY row_number() OVER (PARTITION BY s.user_location, fine_rank ORDER BY last_word, first_word DESC) = 1
),
starts AS (SELECT *, unnest(generate_series(1, len(words))) AS first_word FROM first_hop),
bounds AS (SELECT *, unnest(generate_series(first_word, len(words))) AS last_word FROM starts)
SELECT user_location, b.dictionary, matched_key, place
FROM bounds AS b
JOIN span_entries AS e ON e.dictionary = 'city_mapping_overall' AND name = array_to_string(words[first_word:last_word], ' ')
QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY b.fine_rank, last_word DESC, first_word) = 1
