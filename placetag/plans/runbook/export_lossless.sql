-- The rows read back are the rows written.
-- needs: tag_delimited
SELECT * FROM tag_delimited
