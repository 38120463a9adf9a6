-- needs: tagged_dump_lines
SELECT period, 'mapped_msgs_' || period || '.csv' AS file_name, [
    coalesce(field, '') FOR field IN all_fields || [state_abbreviation, user_city, user_admin2, user_admin1, user_country]
] AS fields
FROM tagged_dump_lines
WHERE period BETWEEN '2020_12' AND '2022_11'
