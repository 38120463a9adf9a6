-- The messages that the comma-based resolver leaves unresolved, with their non-empty term.
-- needs: attach_place
SELECT * FROM (
    SELECT *, regexp_replace(lower(user_location), '^[\p{Z}\t-\r\x1C-\x1F\x85]+|[\p{Z}\t-\r\x1C-\x1F\x85]+$', '', 'g') AS term
    FROM attach_place
    WHERE state_abbreviation IS NULL
)
WHERE term <> ''
