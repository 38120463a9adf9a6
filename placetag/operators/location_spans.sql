-- All spans of each location, of any length.
-- needs: location_words
WITH readings AS (
    SELECT user_location, false AS folded, typed_words AS words FROM location_words
    UNION ALL SELECT user_location, true, folded_words FROM location_words
),
starts AS (SELECT *, unnest(generate_series(1, len(words))) AS first_word FROM readings),
bounds AS (SELECT *, unnest(generate_series(first_word, len(words))) AS last_word FROM starts)
SELECT user_location, folded, first_word::INTEGER AS first_word, last_word::INTEGER AS last_word,
    array_to_string(words[first_word:last_word], ' ') AS span
FROM bounds
