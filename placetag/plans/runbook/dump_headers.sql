-- The first line of every dump.
SELECT file_path, line_no AS header_line, line_text AS header, string_split(line_text, ',') AS names
FROM dump_lines
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
