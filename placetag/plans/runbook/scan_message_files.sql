-- needs: dump_records
SELECT * EXCLUDE (multiline, all_fields) FROM dump_records WHERE NOT multiline
