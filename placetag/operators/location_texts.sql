-- Every string that some query resolves, and the text that it is read as.
SELECT user_location, coalesce(user_location, 'None') AS text
FROM (
    SELECT user_location FROM messages
    UNION SELECT user_location FROM location_labels
    UNION SELECT city_alias FROM city_aliases
)
