-- Every day of the years in which claims were served, submitted or paid.
, dates AS (
    SELECT unnest([service_date, submitted_date, paid_date]) AS d FROM fact
),
days AS (
    SELECT CAST(unnest(generate_series(date_trunc('year', min(d)), date_trunc('year', max(d)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d
    FROM dates
)
SELECT d AS date_key, day(d) AS day, month(d) AS month, monthname(d) AS month_name, quarter(d) AS quarter, year(d) AS year,
       dayname(d) AS weekday_name, isodow(d) >= 6 AS is_weekend
FROM days
