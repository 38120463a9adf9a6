SELECT * FROM gazetteer QUALIFY row_number() OVER (PARTITION BY dictionary, name ORDER BY ord) = 1
