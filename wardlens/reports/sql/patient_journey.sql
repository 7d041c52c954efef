WITH RECURSIVE stays AS (
    FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
), walk AS (
    SELECT *, 1::BIGINT AS admission_number, NULL::BIGINT AS gap FROM stays WHERE previous_admission_id IS NULL
    UNION ALL
    SELECT stays.*, admission_number + 1, stays.admission_date::DATE - walk.discharge_date::DATE
    FROM walk JOIN stays ON stays.previous_admission_id = walk.admission_id
    WHERE admission_number < 10
)
SELECT patient_id, admission_id, admission_date, discharge_date, primary_diagnosis_id, condition_name,
    length_of_stay_days::BIGINT AS length_of_stay_days, admission_number, previous_admission_id,
    gap AS days_since_last_admission
FROM walk
