-- needs: delimited_hits, span_hits
WITH answers AS (
    SELECT 'delimited' AS resolver, user_location, place FROM delimited_hits
    UNION ALL SELECT 'spans', user_location, place FROM span_hits
)
SELECT r.resolver, count(label_id) AS label_count, count(*) FILTER (is_place) AS place_count,
    count(label_id) FILTER (place IS NOT NULL) AS answered,
    count(*) FILTER (is_place AND ends_with(place, ',' || country)) AS correct,
    correct / nullif(answered, 0) AS precision_score, correct / nullif(place_count, 0) AS recall_score
FROM (VALUES ('delimited'), ('spans')) AS r(resolver)
LEFT JOIN location_labels AS l ON is_place = false OR (is_place AND country IS NOT NULL)
LEFT JOIN answers AS a ON a.resolver = r.resolver AND a.user_location IS NOT DISTINCT FROM l.user_location
GROUP BY r.resolver
