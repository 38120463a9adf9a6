SELECT dictionary, row_number() OVER (PARTITION BY dictionary ORDER BY ord)::INTEGER AS row_no, ord, name, mapped_data,
    count(*) OVER (PARTITION BY dictionary) AS entry_count
FROM gazetteer
QUALIFY row_no <= 4
