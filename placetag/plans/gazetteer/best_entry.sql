-- needs: prepare_gazetteer, dictionary_orders
SELECT arity, name, dictionary, mapped_data AS place
FROM prepare_gazetteer JOIN dictionary_orders USING (dictionary)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY arity, name ORDER BY coarse_rank) = 1
