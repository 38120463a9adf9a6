-- needs: location_counts
SELECT *, coalesce(user_location, 'None') AS text FROM location_counts
