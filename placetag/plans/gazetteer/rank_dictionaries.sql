-- needs: dictionary_orders
SELECT gazetteer.*, coarse_rank AS rank, arity FROM gazetteer JOIN dictionary_orders USING (dictionary)
