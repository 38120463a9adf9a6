-- Going through dictionary files changes nothing.
-- needs: split_place
SELECT * FROM split_place
