WITH stays AS (
    SELECT *, (SELECT sum(total_charges) FROM billing WHERE billing.admission_id = stay.admission_id) AS charges
    FROM admissions stay
    WHERE admission_date >= TIMESTAMP '2022-12-31'
)
SELECT patient_id, concat(first_name, ' ', last_name) AS patient_name,
    trunc((DATE '2024-12-31' - date_of_birth) / 365.25)::BIGINT AS current_age,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30days = 1) AS num_readmissions,
    max(admission_date) AS last_admission_date,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los,
    count(*) FILTER (icu_stay_flag = 1) AS icu_admissions,
    (SELECT count(DISTINCT condition_id) FROM patient_medical_history WHERE patient_id = patients.patient_id)
        AS num_chronic_conditions,
    sum(charges)::DOUBLE AS lifetime_costs
FROM patients JOIN stays USING (patient_id)
GROUP BY 1, 2, 3
