-- needs: filter_gazetteer
SELECT dictionary, ord, name, mapped_data FROM filter_gazetteer WHERE list_name = 'study'
