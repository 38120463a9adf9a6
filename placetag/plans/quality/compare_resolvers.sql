-- needs: resolve_delimited, span_hits
SELECT d.user_location, d.place AS delimited_place, s.place AS span_place,
    CASE
        WHEN d.place IS NULL AND s.place IS NULL THEN 'neither'
        WHEN s.place IS NULL THEN 'delimited_only'
        WHEN d.place IS NULL THEN 'spans_only'
        WHEN d.place = s.place THEN 'same'
        WHEN nullif(string_split(d.place, ',')[4], '') = string_split(s.place, ',')[4] THEN 'same_country'
        ELSE 'conflict'
    END AS verdict,
    row_count
FROM resolve_delimited AS d LEFT JOIN span_hits AS s ON d.user_location IS NOT DISTINCT FROM s.user_location
