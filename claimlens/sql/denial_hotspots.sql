-- Combinations denied unusually often, and more often than with any one attribute fewer.
, r AS (
    SELECT p.payer_name, v.specialty, f.provider_id, f.cpt_code, count(*) AS n, count(*) FILTER (f.is_denied) AS d,
           grouping(p.payer_name) AS g1, grouping(v.specialty) AS g2, grouping(f.provider_id) AS g3, grouping(f.cpt_code) AS g4
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_provider v ON f.provider_id = v.provider_id
    GROUP BY CUBE (p.payer_name, v.specialty, f.provider_id, f.cpt_code) HAVING count(*) >= 50),
a AS (SELECT count(*) AS n, count(*) FILTER (is_denied) AS d FROM fact)
SELECT payer_name, specialty, provider_id, cpt_code, c.n AS total_claims, c.d AS denied_claims, c.d / c.n AS denial_rate,
       c.d - c.n * (a.d / a.n) AS excess_denials
FROM r c, a
WHERE g1 + g2 + g3 + g4 < 4 AND c.d > 0 AND 2 * c.d * a.n >= 3 * a.d * c.n AND NOT EXISTS (
    SELECT 1 FROM r q
    WHERE q.g1 + q.g2 + q.g3 + q.g4 = c.g1 + c.g2 + c.g3 + c.g4 + 1 AND q.d * c.n >= c.d * q.n
      AND (q.g1 = 1 OR q.payer_name = c.payer_name) AND (q.g2 = 1 OR q.specialty = c.specialty)
      AND (q.g3 = 1 OR q.provider_id = c.provider_id) AND (q.g4 = 1 OR q.cpt_code = c.cpt_code))
