-- Each location's words as typed and case-folded.
-- needs: location_texts
SELECT user_location, typed_words, regexp_extract_all(
    replace(replace(replace(replace(replace(lower(coalesce(array_to_string(typed_words, ' '), '')),
        'south africa', 'South Africa'), 'nigeria', 'Nigeria'), 'kenya', 'Kenya'), 'ghana', 'Ghana'), 'uganda', 'Uganda'),
    '[^ ]+'
) AS folded_words
FROM (SELECT user_location, regexp_extract_all(text, '[\p{L}\p{N}_]+') AS typed_words FROM location_texts)
