-- needs: filter_gazetteer, suffix_probes, place_columns
WITH entries AS (SELECT * FROM filter_gazetteer UNION ALL SELECT NULL, * FROM gazetteer),
hits AS (
    SELECT list_name, user_location, mapped_data
    FROM suffix_probes AS p JOIN entries AS e ON p.dictionary = e.dictionary AND p.name = lower(e.name)
    QUALIFY row_number() OVER (PARTITION BY list_name, user_location ORDER BY arity DESC, coarse_rank, ord) = 1
)
SELECT list_name, message_id, period, m.user_location, place_columns.*
FROM messages AS m
JOIN hits ON m.user_location IS NOT DISTINCT FROM hits.user_location
JOIN place_columns ON state_abbreviation = mapped_data
