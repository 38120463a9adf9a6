-- needs: dictionary_orders
SELECT arity, lower(name) AS name, list_sort(list(DISTINCT mapped_data)) AS places,
    count(DISTINCT dictionary)::INTEGER AS dictionary_count, first(mapped_data ORDER BY coarse_rank, ord) AS first_place
FROM gazetteer JOIN dictionary_orders USING (dictionary)
WHERE name IS NOT NULL AND mapped_data IS NOT NULL
GROUP BY arity, lower(name)
HAVING count(DISTINCT mapped_data) > 1
