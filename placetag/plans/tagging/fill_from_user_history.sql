-- needs: attach_place, place_observations
SELECT message_id, m.user_id, m.collected_at, place, donor.collected_at AS seen_at
FROM (SELECT * FROM attach_place WHERE state_abbreviation IS NULL) AS m
ASOF JOIN place_observations AS donor ON m.user_id = donor.user_id AND m.collected_at >= donor.collected_at
