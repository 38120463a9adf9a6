-- Each location on its way to the parts that the comma-based resolver looks up.
-- needs: location_texts
SELECT *, [CASE part WHEN 'usa' THEN 'united states' WHEN 'uk' THEN 'united kingdom' ELSE part END FOR part IN stripped] AS parts
FROM (
    SELECT *, [
        regexp_replace(piece, '^[\p{Z}\t-\r\x1C-\x1F\x85]+|[\p{Z}\t-\r\x1C-\x1F\x85]+$', '', 'g')
        FOR piece IN string_split(lower(cleaned), ',')
    ] AS stripped
    FROM (SELECT user_location, regexp_replace(text, '[^\p{L}\p{N}_]+,', ' ', 'g') AS cleaned FROM location_texts)
)
