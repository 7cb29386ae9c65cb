-- The denial reason dimension with the not-denied reason.
SELECT * FROM dim_denial_reason ORDER BY denial_code
