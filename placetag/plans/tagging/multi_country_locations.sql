-- needs: location_counts, text_mentions
SELECT user_location, list_sort(list_distinct(list(nullif(string_split(place, ',')[4], '')))) AS countries,
    count(*)::INTEGER AS mention_count, row_count
FROM location_counts JOIN text_mentions ON text = user_location
GROUP BY user_location, row_count
HAVING len(countries) > 1
