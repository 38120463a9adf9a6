-- needs: prepare_gazetteer, suffix_probes
WITH changes AS (
    SELECT dictionary, lower(name) AS name, mapped_data, edit_kind, edited_at, edit_id FROM gazetteer_edits WHERE edit_kind IN ('put', 'drop')
    UNION ALL SELECT dictionary, name, mapped_data, 'put', TIMESTAMP '-infinity', NULL FROM prepare_gazetteer
),
candidates AS MATERIALIZED (SELECT * FROM suffix_probes JOIN changes USING (dictionary, name)),
in_force AS (
    SELECT m.user_location, collected_at, arity, coarse_rank, mapped_data, edit_kind, edit_id
    FROM (SELECT DISTINCT user_location, collected_at FROM messages) AS m
    JOIN candidates AS c ON m.user_location IS NOT DISTINCT FROM c.user_location AND edited_at <= collected_at
    QUALIFY row_number() OVER (PARTITION BY m.user_location, collected_at, dictionary ORDER BY edited_at DESC, edit_id DESC) = 1
),
hits AS (
    SELECT * FROM in_force WHERE edit_kind = 'put'
    QUALIFY row_number() OVER (PARTITION BY user_location, collected_at ORDER BY arity DESC, coarse_rank) = 1
)
SELECT message_id, m.collected_at, m.user_location, mapped_data AS state_abbreviation, edit_id
FROM messages AS m JOIN hits ON m.user_location IS NOT DISTINCT FROM hits.user_location AND m.collected_at = hits.collected_at
WHERE mapped_data IS NOT NULL
