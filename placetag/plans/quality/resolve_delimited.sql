-- needs: expand_abbreviations, delimited_hits
SELECT l.user_location, row_count, len(parts)::INTEGER AS part_count,
    CASE
        WHEN len(parts) > 3 THEN 'too_many_parts'
        WHEN dictionary IS NULL THEN 'no_match'
        WHEN place IS NULL THEN 'null_place'
        ELSE 'resolved'
    END AS outcome,
    dictionary, matched_key, place
FROM expand_abbreviations AS l LEFT JOIN delimited_hits AS h ON l.user_location IS NOT DISTINCT FROM h.user_location
