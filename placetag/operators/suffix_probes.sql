-- Every dictionary and key that the comma-based resolver tries for a location.
-- needs: location_parts, dictionary_orders
SELECT user_location, dictionary_orders.*, array_to_string(parts[-arity:], ' ') AS name
FROM location_parts JOIN dictionary_orders ON len(parts) BETWEEN arity AND 3
