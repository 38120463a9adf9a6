-- needs: attach_place, place_columns
SELECT * FROM attach_place JOIN place_columns USING (state_abbreviation)
