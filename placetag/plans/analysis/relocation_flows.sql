-- needs: user_place_history
SELECT strftime(later.valid_from, '%Y_%m') AS move_period, earlier.user_country AS from_country, later.user_country AS to_country,
    count(*) AS move_count, count(DISTINCT later.user_id) AS user_count
FROM user_place_history AS earlier
JOIN user_place_history AS later ON later.user_id = earlier.user_id AND later.spell_no = earlier.spell_no + 1
WHERE from_country <> '' AND to_country <> '' AND from_country <> to_country
GROUP BY ALL
