-- Care episodes per patient: a claim more than 30 days after the patient's latest earlier service starts one.
WITH days AS (
    SELECT DISTINCT patient_id, service_date FROM fact
),
starts AS (
    SELECT patient_id, service_date,
           CASE WHEN lag(service_date) OVER (PARTITION BY patient_id ORDER BY service_date) IS NULL
                  OR service_date - lag(service_date) OVER (PARTITION BY patient_id ORDER BY service_date) > 30
                THEN 1 ELSE 0 END AS s
    FROM days
),
numbered AS (
    SELECT patient_id, service_date,
           sum(s) OVER (PARTITION BY patient_id ORDER BY service_date ROWS UNBOUNDED PRECEDING)::INTEGER AS episode_no
    FROM starts
)
SELECT f.patient_id, n.episode_no, min(f.service_date) AS start_date, max(f.service_date) AS end_date,
       count(*)::BIGINT AS claim_count, count(DISTINCT f.provider_id)::BIGINT AS provider_count,
       sum(f.billed_amount) AS total_billed
FROM fact f JOIN numbered n ON f.patient_id = n.patient_id AND f.service_date = n.service_date
GROUP BY f.patient_id, n.episode_no
