-- needs: prepare_gazetteer
WITH deciding AS (
    SELECT dictionary, lower(name) AS name, mapped_data, edit_id, edit_kind
    FROM gazetteer_edits
    WHERE name IS NOT NULL AND edit_kind IN ('put', 'drop')
    QUALIFY row_number() OVER (PARTITION BY dictionary, lower(name) ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT dictionary, name, mapped_data, edit_id FROM deciding WHERE edit_kind = 'put'
UNION ALL
SELECT dictionary, name, mapped_data, NULL FROM prepare_gazetteer ANTI JOIN deciding USING (dictionary, name) WHERE name IS NOT NULL
