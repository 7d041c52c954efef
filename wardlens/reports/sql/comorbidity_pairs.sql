WITH history AS (
    SELECT patient_id, condition_id, count(*) OVER (PARTITION BY condition_id) AS prevalence
    FROM patient_medical_history JOIN medical_conditions USING (condition_id)
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id, condition_id
), readmitted AS (
    SELECT DISTINCT patient_id FROM admissions WHERE readmission_within_30days = 1
)
SELECT a.condition_id AS condition_a, b.condition_id AS condition_b, count(*) AS num_patients,
    count(*) * (SELECT count(DISTINCT patient_id) FROM history) / (a.prevalence * b.prevalence) AS lift,
    count(readmitted.patient_id) AS readmitted_patients
FROM history a JOIN history b USING (patient_id) LEFT JOIN readmitted USING (patient_id)
WHERE a.condition_id < b.condition_id
GROUP BY 1, 2, a.prevalence, b.prevalence
