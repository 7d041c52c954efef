WITH RECURSIVE stays AS (
    SELECT admissions.*, coalesce(category, 'Unknown') AS step
    FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
), walk AS (
    SELECT *, step AS pathway, 1::BIGINT AS depth FROM stays WHERE previous_admission_id IS NULL
    UNION ALL
    SELECT stays.*, pathway || ' > ' || stays.step, depth + 1
    FROM walk JOIN stays ON stays.previous_admission_id = walk.admission_id
    WHERE depth < 10
)
SELECT pathway, depth, count(*) AS num_stays, count(DISTINCT patient_id) AS num_patients,
    count(*) FILTER (mortality_flag = 1) AS deaths
FROM walk
WHERE depth > 1
GROUP BY ALL
