-- needs: location_counts, dictionary_orders, prepare_gazetteer, place_columns
WITH entries AS (
    SELECT dictionary, ord, mapped_data, trim(regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{N}_]+', ' ', 'g')) AS name
    FROM prepare_gazetteer
),
folded AS (
    SELECT user_location, [
        CASE part WHEN 'usa' THEN 'united states' WHEN 'uk' THEN 'united kingdom' ELSE part END
        FOR part IN [
            trim(regexp_replace(lower(strip_accents(piece)), '[^\p{L}\p{N}_]+', ' ', 'g'))
            FOR piece IN string_split(user_location, ',')
        ] IF part <> ''
    ] AS parts
    FROM location_counts
),
probes AS (
    SELECT user_location, dictionary_orders.*, array_to_string(parts[-arity:], ' ') AS name
    FROM folded JOIN dictionary_orders ON len(parts) >= arity
),
hits AS (
    SELECT user_location, mapped_data FROM probes JOIN entries USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, coarse_rank, ord) = 1
)
SELECT message_id, period, user_location, place_columns.*
FROM messages JOIN hits USING (user_location) JOIN place_columns ON state_abbreviation = mapped_data
