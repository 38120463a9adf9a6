-- needs: resolve_delimited
SELECT user_location, row_count, place FROM resolve_delimited WHERE part_count = 1
