-- needs: resolve_spans
SELECT user_location, dictionary, matched_key, place FROM resolve_spans WHERE dictionary IN ('city_alias', 'city_alias_clean')
