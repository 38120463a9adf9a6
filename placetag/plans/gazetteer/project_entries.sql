SELECT dictionary, ord, name, mapped_data FROM gazetteer
UNION ALL SELECT 'city_alias', ord, city_alias, city FROM city_aliases
UNION ALL SELECT 'city_alias_clean', ord, city_alias_clean, city FROM city_aliases
