-- needs: dictionary_orders
SELECT * FROM gazetteer WHERE dictionary IN (SELECT dictionary FROM dictionary_orders)
