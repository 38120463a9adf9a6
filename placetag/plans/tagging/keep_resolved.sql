-- needs: attach_place
SELECT * FROM attach_place WHERE state_abbreviation IS NOT NULL
