-- Payments to come per submission month, by the growth of older months' payments.
, paid AS (
    SELECT date_trunc('month', submitted_date) AS cohort, paid_amount,
           greatest(0, date_diff('month', date_trunc('month', submitted_date), date_trunc('month', paid_date))) AS lag
    FROM fact WHERE claim_status = 'Paid' AND submitted_date <= DATE '2025-12-31' AND paid_date <= DATE '2025-12-31'),
cohorts AS (SELECT DISTINCT cohort, date_diff('month', cohort, DATE '2025-12-01') AS n FROM paid),
ages AS (SELECT cohort, n, unnest(range(0, n + 1)) AS k FROM cohorts),
c AS (SELECT a.cohort, a.n, a.k, coalesce(sum(p.paid_amount), 0) AS total
      FROM ages a LEFT JOIN paid p ON p.cohort = a.cohort AND p.lag <= a.k GROUP BY ALL),
f AS (SELECT a.k, CASE WHEN sum(a.total) > 0 THEN CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) ELSE 1 END AS growth
      FROM c a JOIN c b ON b.cohort = a.cohort AND b.k = a.k + 1 GROUP BY a.k),
e AS (SELECT c.cohort, c.total, CAST(round(CAST(c.total AS DOUBLE) * coalesce((SELECT product(growth) FROM f WHERE f.k >= c.n), 1), 2) AS DECIMAL(20, 2)) AS expected
      FROM c WHERE c.k = c.n)
SELECT CAST(cohort AS DATE) AS submitted_month, total AS paid_to_date, expected AS expected_total, expected - total AS expected_remaining FROM e
