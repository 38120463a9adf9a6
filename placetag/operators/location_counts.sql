-- The distinct profile locations and their numbers of rows.
SELECT user_location, count(*) AS row_count FROM messages GROUP BY user_location
