-- The records of every dump, read both by single lines and by balanced quotes.
-- needs: dump_headers
WITH body AS (
    SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER earlier, 0) % 2 = 0 AS begins
    FROM dump_lines JOIN dump_headers USING (file_path)
    WHERE line_no > header_line
    WINDOW earlier AS (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
records AS (
    SELECT false AS multiline, file_path, line_text AS record FROM body
    UNION ALL
    SELECT true, file_path, string_agg(line_text, chr(10) ORDER BY line_no)
    FROM (SELECT *, count_if(begins) OVER (PARTITION BY file_path ORDER BY line_no) AS record_no FROM body)
    GROUP BY file_path, record_no
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE
            WHEN field = '' OR (field = '""' AND NOT multiline) THEN NULL
            WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"')
            ELSE field
        END
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM records JOIN dump_headers USING (file_path)
    WHERE replace(record, ' ', '') <> '' AND record <> header
)
SELECT multiline, file_path, list_resize(fields, len(names)) AS all_fields,
    CASE WHEN fields IS NULL THEN 'broken' WHEN len(fields) <> len(names) THEN 'ragged' ELSE 'ok' END AS status,
    fields[list_position(names, 'message_id')] AS message_id,
    fields[list_position(names, 'user_id')] AS user_id,
    fields[list_position(names, 'created_at')] AS created_at,
    fields[list_position(names, 'message')] AS message,
    fields[list_position(names, 'user_location')] AS user_location,
    CASE WHEN fields IS NULL THEN record END AS raw_line
FROM split
