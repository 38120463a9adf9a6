-- needs: location_counts, location_spans, span_entries
SELECT s.*
FROM location_spans AS s
SEMI JOIN location_counts AS c ON c.user_location IS NOT DISTINCT FROM s.user_location
SEMI JOIN span_entries
    ON split_part(name, ' ', 1) = split_part(span, ' ', 1) AND len(string_split(name, ' ')) = last_word - first_word + 1
