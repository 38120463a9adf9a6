-- needs: attach_place
SELECT period, count(message_id) AS landed_rows, count(state_abbreviation) AS tagged_rows,
    landed_rows - tagged_rows AS unresolved_rows, tagged_rows AS exported_rows, tagged_rows AS loaded_rows
FROM (SELECT strftime(unnest(generate_series(DATE '2020-12-01', DATE '2022-11-01', INTERVAL 1 MONTH)), '%Y_%m') AS period)
LEFT JOIN attach_place USING (period)
GROUP BY period
