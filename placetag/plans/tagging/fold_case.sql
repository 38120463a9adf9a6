-- needs: location_counts, location_words
SELECT c.*, folded_words AS words
FROM location_counts AS c JOIN location_words AS w ON c.user_location IS NOT DISTINCT FROM w.user_location
