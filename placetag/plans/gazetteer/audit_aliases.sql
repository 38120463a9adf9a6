-- needs: span_hits, span_entries
SELECT ord, city_alias, city, CASE
    WHEN city_alias IS NULL OR city IS NULL THEN 'incomplete'
    WHEN ord < max(ord) OVER (PARTITION BY city_alias) THEN 'overridden'
    WHEN NOT regexp_full_match(city_alias, '[\p{L}\p{N}_]+( [\p{L}\p{N}_]+)*') THEN 'unreachable'
    WHEN EXISTS (SELECT 1 FROM span_hits WHERE user_location = city_alias AND NOT via_alias) THEN 'shadowed'
    WHEN NOT EXISTS (SELECT 1 FROM span_entries WHERE dictionary = 'city_mapping_overall' AND name = city) THEN 'unknown_city'
    ELSE 'ok'
END AS status
FROM city_aliases
