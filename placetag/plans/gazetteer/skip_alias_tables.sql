SELECT * FROM gazetteer WHERE dictionary NOT LIKE '%Alias%'
