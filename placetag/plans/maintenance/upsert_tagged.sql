-- needs: attach_place, place_columns
SELECT * FROM (
    SELECT message_id, period, collected_at, user_location, state_abbreviation FROM attach_place
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY collected_at DESC, period DESC, user_location DESC NULLS LAST) = 1
)
JOIN place_columns USING (state_abbreviation)
