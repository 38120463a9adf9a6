-- With every non-word character put in brackets, a whole word is one that stands between "]" and "[".
WITH lines AS (
    SELECT *, ']' || regexp_replace(concat(ord, ',', name, ',', mapped_data), '[^\p{L}\p{N}_]', '[\0]', 'g') || '[' AS line
    FROM gazetteer
),
terms AS (
    SELECT list_name, ']' || regexp_replace(country, '[^\p{L}\p{N}_]', '[\0]', 'g') || '[' AS term
    FROM country_lists
    WHERE country <> ''
)
SELECT DISTINCT list_name, dictionary, ord, name, mapped_data FROM lines JOIN terms ON contains(line, term)
