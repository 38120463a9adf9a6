-- needs: compare_resolvers
SELECT period, count(*) AS row_count, count(*) FILTER (m.user_location <> '') AS located_rows,
    count(delimited_place) AS delimited_rows, count(span_place) AS span_rows, count(*) FILTER (verdict <> 'neither') AS either_rows,
    count(*) FILTER (string_split(delimited_place, ',')[1] <> '') AS city_rows,
    delimited_rows / count(*) AS delimited_share, span_rows / count(*) AS span_share
FROM messages AS m JOIN compare_resolvers AS c ON m.user_location IS NOT DISTINCT FROM c.user_location
GROUP BY period
