-- The entries of the word-span resolver's thirteen lookups.
-- needs: filter_by_countries, dictionary_orders
SELECT * FROM (
    SELECT dictionary, fine_rank, ord, name, mapped_data AS place FROM filter_by_countries JOIN dictionary_orders USING (dictionary)
    UNION ALL SELECT 'city_alias', 12, ord, city_alias, city FROM city_aliases
    UNION ALL SELECT 'city_alias_clean', 13, ord, city_alias_clean, city FROM city_aliases
)
QUALIFY row_number() OVER (PARTITION BY dictionary, name ORDER BY ord DESC) = 1
