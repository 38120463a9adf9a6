-- needs: location_counts, dictionary_orders, prepare_gazetteer, place_columns
WITH stripped AS (
    SELECT user_location, [
        regexp_replace(piece, '^[\p{Z}\t-\r\x1C-\x1F\x85]+|[\p{Z}\t-\r\x1C-\x1F\x85]+$', '', 'g')
        FOR piece IN string_split(lower(regexp_replace(user_location, '[^\p{L}\p{N}_]+,', ',', 'g')), ',')
    ] AS parts
    FROM location_counts
),
probes AS (
    SELECT user_location, dictionary_orders.*, array_to_string([
        CASE part WHEN 'usa' THEN 'united states' WHEN 'uk' THEN 'united kingdom' ELSE part END FOR part IN parts[-arity:]
    ], ' ') AS name
    FROM stripped JOIN dictionary_orders ON len(parts) BETWEEN arity AND 3
),
hits AS (
    SELECT user_location, mapped_data FROM probes JOIN prepare_gazetteer USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, coarse_rank) = 1
)
SELECT message_id, period, user_location, place_columns.*
FROM messages JOIN hits USING (user_location) JOIN place_columns ON state_abbreviation = mapped_data
