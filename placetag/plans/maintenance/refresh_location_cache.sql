-- needs: attach_place
SELECT user_location, state_abbreviation AS place, min(period) AS first_period, max(period) AS last_period,
    count(DISTINCT period) AS period_count, count(*) AS row_count
FROM attach_place
WHERE user_location IS NOT NULL
GROUP BY ALL
