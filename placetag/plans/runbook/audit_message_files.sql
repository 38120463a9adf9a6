-- needs: dump_headers, scan_message_files
SELECT file_path,
    CASE WHEN regexp_full_match(string_split(file_path, '/')[-1], 'msgs_[0-9]{4}_(0[1-9]|1[0-2])\.csv') THEN file_path[-11:-5] END AS period,
    header,
    list_contains(names, 'user_location') AS has_location,
    header = (SELECT header FROM dump_headers GROUP BY header ORDER BY count(*) DESC, header LIMIT 1) AS usual_header,
    count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status = 'ragged') AS ragged_lines,
    count(*) FILTER (status = 'broken') AS broken_lines
FROM dump_headers LEFT JOIN scan_message_files USING (file_path)
GROUP BY file_path, header, names
