-- Denials per payer against those expected from each procedure's rate over all payers.
, codes AS (SELECT cpt_code, avg(CAST(is_denied AS INT)) AS rate FROM fact GROUP BY cpt_code)
SELECT p.payer_name, count(*) AS total_claims, count(*) FILTER (f.is_denied) AS denied_claims,
       count(*) FILTER (f.is_denied) / count(*) AS denial_rate, sum(c.rate) AS expected_denials,
       count(*) FILTER (f.is_denied) / nullif(sum(c.rate), 0) AS denial_ratio,
       count(*) FILTER (f.is_denied) / nullif(sum(c.rate), 0) * (SELECT avg(CAST(is_denied AS INT)) FROM fact) AS adjusted_rate
FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN codes c ON f.cpt_code = c.cpt_code
GROUP BY p.payer_name
