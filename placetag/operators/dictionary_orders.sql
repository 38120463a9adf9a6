-- The number of levels in each dictionary's keys, and its priority in either resolver.
SELECT * FROM (VALUES
    ('country_mapping', 1, 1, 11),
    ('state_mapping', 1, 2, 9),
    ('city_mapping_overall', 1, 3, 5),
    ('state_country_mapping', 2, 4, 10),
    ('district_country_mapping', 2, 5, 8),
    ('district_state_mapping', 2, 6, 6),
    ('city_country_mapping', 2, 7, 4),
    ('city_state_mapping', 2, 8, 2),
    ('city_admin2_mapping', 2, 9, 1),
    ('district_state_country_mapping', 3, 10, 7),
    ('city_state_country_mapping', 3, 11, 3)
) AS priorities(dictionary, arity, coarse_rank, fine_rank)
