-- The calendar dimension with a boolean weekend flag.
SELECT * FROM dim_date ORDER BY date_key
