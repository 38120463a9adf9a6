-- needs: unresolved_terms
WITH RECURSIVE terms AS (
    SELECT term, count(*) AS row_count, regexp_replace(term, '[^ -~]', '?', 'g') AS plain FROM unresolved_terms GROUP BY term
),
-- DuckDB measures edits in bytes, so its distance only narrows the pairs down; each edit is then tried by code point.
pairs AS (
    SELECT a.term AS longer, b.term AS shorter FROM terms AS a, terms AS b
    WHERE a.term <> b.term AND length(b.term) >= 5 AND length(a.term) - length(b.term) IN (0, 1) AND levenshtein(a.plain, b.plain) <= 1
),
links AS (
    SELECT unnest([longer, shorter]) AS here, unnest([shorter, longer]) AS there FROM pairs
    WHERE list_bool_or([
        starts_with(shorter, left(longer, i - 1)) AND ends_with(shorter, substring(longer, i + 1))
        FOR i IN generate_series(1, length(longer))
    ])
),
connected(origin, member) AS (
    SELECT term, term FROM terms
    UNION SELECT origin, there FROM connected JOIN links ON here = member
)
SELECT origin AS term, max(row_count) FILTER (member = origin) AS row_count,
    first(member ORDER BY terms.row_count DESC, member) AS head_term, count(*) AS cluster_size
FROM connected JOIN terms ON term = member
GROUP BY origin
