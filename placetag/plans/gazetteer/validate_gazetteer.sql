-- needs: dictionary_orders
WITH entries AS (
    SELECT *, regexp_full_match(coalesce(name, ''), '[\p{Z}\t-\r\x1C-\x1F\x85]*') AS blank,
        min(ord) OVER (PARTITION BY dictionary, name) AS first_ord
    FROM gazetteer
)
SELECT dictionary, ord, problem, name, mapped_data FROM (
    SELECT *, 'unknown_dictionary' AS problem FROM entries WHERE dictionary NOT IN (SELECT dictionary FROM dictionary_orders)
    UNION ALL SELECT *, 'blank_key' FROM entries WHERE blank
    UNION ALL SELECT *, 'padded_key' FROM entries
        WHERE NOT blank AND regexp_matches(name, '^[\p{Z}\t-\r\x1C-\x1F\x85]|[\p{Z}\t-\r\x1C-\x1F\x85]$|  ')
    UNION ALL SELECT *, 'comma_in_key' FROM entries WHERE contains(name, ',')
    UNION ALL SELECT *, 'punctuation_in_key' FROM entries WHERE NOT regexp_full_match(name, '[\p{L}\p{N}_ ,]*')
    UNION ALL SELECT *, 'repeated_key' FROM entries WHERE name IS NOT NULL AND ord > first_ord
    UNION ALL SELECT *, 'null_place' FROM entries WHERE mapped_data IS NULL
    UNION ALL SELECT *, 'field_count' FROM entries WHERE len(string_split(mapped_data, ',')) <> 4
)
