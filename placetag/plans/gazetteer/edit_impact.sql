-- needs: resolve_delimited, suffix_probes, apply_gazetteer_edits
WITH deciding AS (
    SELECT dictionary, lower(name) AS name, edit_kind, mapped_data, edit_id
    FROM gazetteer_edits
    WHERE name IS NOT NULL AND edit_kind IN ('put', 'drop')
    QUALIFY row_number() OVER (PARTITION BY dictionary, lower(name) ORDER BY edited_at DESC, edit_id DESC) = 1
),
hits AS (
    SELECT user_location, mapped_data AS new_place, edit_id FROM suffix_probes JOIN apply_gazetteer_edits USING (dictionary, name)
    QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY arity DESC, coarse_rank) = 1
),
changes AS (
    SELECT coalesce(dropped.edit_id, hits.edit_id) AS edit_id, place AS old_place, new_place, row_count
    FROM resolve_delimited AS old
    LEFT JOIN hits ON old.user_location IS NOT DISTINCT FROM hits.user_location
    LEFT JOIN deciding AS dropped ON edit_kind = 'drop' AND dropped.dictionary = old.dictionary AND name = matched_key
    WHERE place IS DISTINCT FROM new_place
)
SELECT deciding.*,
    coalesce(sum(row_count) FILTER (old_place IS NULL), 0)::BIGINT AS gained_rows,
    coalesce(sum(row_count) FILTER (new_place IS NULL), 0)::BIGINT AS lost_rows,
    coalesce(sum(row_count) FILTER (old_place <> new_place), 0)::BIGINT AS moved_rows
FROM deciding LEFT JOIN changes USING (edit_id)
GROUP BY ALL
