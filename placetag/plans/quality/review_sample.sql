-- needs: resolve_delimited
SELECT user_location, coalesce(dictionary, 'no_hit') AS stratum, place, row_count,
    greatest(count(*) OVER (PARTITION BY dictionary) / 25, 1) AS weight
FROM resolve_delimited
WHERE user_location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dictionary ORDER BY sha256(user_location)) <= 25
