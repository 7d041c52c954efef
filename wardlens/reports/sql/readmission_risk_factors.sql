WITH cases AS (
    SELECT DISTINCT stay.*, patient_age_at_admission AS age, category, total_charges,
        (SELECT count(DISTINCT procedure_id) FROM patient_procedures WHERE admission_id = stay.admission_id)
            AS procedures
    FROM admissions stay JOIN medical_conditions ON condition_id = primary_diagnosis_id
    LEFT JOIN billing USING (admission_id)
)
SELECT if(age < 40, '18-39', if(age < 60, '40-59', if(age < 75, '60-74', '75+'))) AS age_group,
    category AS diagnosis_category,
    if(icu_stay_flag = 1, 'Yes', 'No') AS icu_stay,
    count(*) AS total_admissions,
    sum(readmission_within_30days)::BIGINT AS readmissions,
    round(10000 * sum(readmission_within_30days) / count(*)) / 100 AS readmission_rate,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los,
    round(100 * sum(procedures) / count(procedures)) / 100 AS avg_procedures,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charges
FROM cases
GROUP BY ALL
