-- needs: resolve_delimited, location_parts, prepare_gazetteer, dictionary_orders
WITH terms AS (
    SELECT parts[-1] AS term, sum(row_count)::BIGINT AS row_count
    FROM resolve_delimited JOIN location_parts USING (user_location)
    WHERE outcome = 'no_match' AND length(parts[-1]) >= 5
    GROUP BY term
),
-- DuckDB measures edits in bytes. Two edits of code points are at most two edits once all others than ASCII look alike.
pairs AS (
    SELECT term, row_count, name, dictionary, mapped_data, coarse_rank, list_distinct(string_split(term || name, '')) AS alphabet
    FROM (SELECT *, regexp_replace(term, '[^ -~]', '?', 'g') AS plain_term FROM terms), (
        SELECT *, regexp_replace(name, '[^ -~]', '?', 'g') AS plain_name
        FROM prepare_gazetteer JOIN dictionary_orders USING (dictionary) WHERE arity = 1 AND mapped_data IS NOT NULL
    )
    WHERE abs(length(term) - length(name)) <= 2 AND levenshtein(plain_term, plain_name) <= 2
),
measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(term, '')], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(name, '')], '')
    )::INTEGER AS distance
    FROM pairs
)
SELECT term, name AS suggested_key, dictionary, mapped_data AS place, distance, row_count
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, coarse_rank, name) = 1
