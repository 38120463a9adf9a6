-- needs: tagged_dump_lines
SELECT * EXCLUDE (all_fields) FROM tagged_dump_lines WHERE period BETWEEN '2022_01' AND '2022_11'
