-- The lines of all usable dumps that resolve, with their place columns.
-- needs: dump_records, audit_message_files, dictionary_orders, prepare_gazetteer, place_columns
WITH scanned AS (
    SELECT period, file_path, all_fields, message_id, user_location, coalesce(user_location, 'None') AS text
    FROM dump_records JOIN audit_message_files USING (file_path)
    WHERE status <> 'broken' AND has_location AND NOT multiline
),
stripped AS (
    SELECT DISTINCT text, [
        regexp_replace(piece, '^[\p{Z}\t-\r\x1C-\x1F\x85]+|[\p{Z}\t-\r\x1C-\x1F\x85]+$', '', 'g')
        FOR piece IN string_split(lower(regexp_replace(text, '[^\p{L}\p{N}_]+,', ' ', 'g')), ',')
    ] AS parts
    FROM scanned
),
probes AS (
    SELECT text, dictionary_orders.*, array_to_string([
        CASE part WHEN 'usa' THEN 'united states' WHEN 'uk' THEN 'united kingdom' ELSE part END FOR part IN parts[-arity:]
    ], ' ') AS name
    FROM stripped JOIN dictionary_orders ON len(parts) BETWEEN arity AND 3
),
hits AS (
    SELECT text, mapped_data FROM probes JOIN prepare_gazetteer USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY arity DESC, coarse_rank) = 1
)
SELECT period, file_path, all_fields, message_id, user_location, place_columns.*
FROM scanned JOIN hits USING (text) JOIN place_columns ON state_abbreviation = mapped_data
