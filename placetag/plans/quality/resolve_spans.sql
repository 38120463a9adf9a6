-- needs: tokenize, span_hits
SELECT l.user_location, row_count, len(words)::INTEGER AS word_count, dictionary, matched_key, folded, first_word, last_word, place
FROM tokenize AS l LEFT JOIN span_hits AS h ON l.user_location IS NOT DISTINCT FROM h.user_location
