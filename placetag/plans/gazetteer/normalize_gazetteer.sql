SELECT dictionary, ord, lower(name) AS name, mapped_data
FROM gazetteer
WHERE NOT contains(dictionary, 'Alias')
QUALIFY row_number() OVER (PARTITION BY dictionary, lower(name) ORDER BY ord) = 1
