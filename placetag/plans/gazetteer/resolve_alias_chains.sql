WITH RECURSIVE links AS (
    SELECT city_alias AS source, arg_max(city, ord) AS target
    FROM city_aliases WHERE city_alias IS NOT NULL AND city IS NOT NULL GROUP BY city_alias
),
walks(origin, reached, visited) AS (
    SELECT source, source, [source] FROM links
    UNION ALL
    SELECT origin, target, list_append(visited, target)
    FROM walks JOIN links ON source = reached WHERE NOT list_contains(visited, target)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT source FROM links WHERE source <> target))
SELECT source AS city_alias, reached AS final_city, (len(visited) - 1)::INTEGER AS hops, reached IS NULL AS circular
FROM links LEFT JOIN ends ON origin = source
