-- needs: location_counts, location_parts
SELECT c.*, cleaned AS text
FROM location_counts AS c JOIN location_parts AS p ON c.user_location IS NOT DISTINCT FROM p.user_location
