-- needs: expand_abbreviations
SELECT user_location, row_count,
    CASE WHEN len(parts) = 3 THEN array_to_string(parts, ' ') END AS key3,
    CASE WHEN len(parts) IN (2, 3) THEN array_to_string(parts[-2:], ' ') END AS key2,
    CASE WHEN len(parts) <= 3 THEN parts[-1] END AS key1
FROM expand_abbreviations
