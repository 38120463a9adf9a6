SELECT DISTINCT list_name, dictionary, ord, name, mapped_data
FROM gazetteer JOIN country_lists ON country <> '' AND ends_with(mapped_data, ',' || country)
