-- The mentions in every message text and profile location.
-- needs: span_entries
WITH entries AS (
    SELECT * FROM span_entries WHERE fine_rank <= 11 QUALIFY row_number() OVER (PARTITION BY name ORDER BY fine_rank) = 1
),
texts AS (
    SELECT text, md5(text) AS digest, regexp_extract_all(text, '[\p{L}\p{N}_]+') AS words
    FROM (SELECT message AS text FROM messages UNION SELECT user_location FROM messages)
),
positions AS (SELECT digest, unnest(generate_series(1, len(words))) AS start, unnest(words) AS word FROM texts),
windows AS (
    SELECT digest, start, list(word) OVER (
        PARTITION BY digest ORDER BY start
        ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(string_split(name, ' '))), 1) - 1 FROM entries) FOLLOWING
    ) AS ahead
    FROM positions
),
spans AS (
    SELECT digest, start, size, array_to_string(ahead[1:size], ' ') AS span
    FROM (SELECT *, unnest(generate_series(1, len(ahead))) AS size FROM windows)
),
hits AS (
    SELECT digest, start::INTEGER AS first_word, (start + size - 1)::INTEGER AS last_word, name AS matched_key, dictionary, place
    FROM spans JOIN entries ON span = name
)
SELECT text, hit.* EXCLUDE (digest)
FROM hits AS hit JOIN texts USING (digest)
WHERE NOT EXISTS (
    SELECT 1 FROM hits AS wider
    WHERE wider.digest = hit.digest AND wider.first_word <= hit.first_word AND wider.last_word >= hit.last_word
        AND wider.matched_key <> hit.matched_key
)
