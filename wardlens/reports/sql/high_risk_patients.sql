WITH profiles AS (
    SELECT patient_id, concat(first_name, ' ', last_name) AS patient_name,
        trunc((DATE '2024-12-31' - date_of_birth) / 365.25)::BIGINT AS current_age,
        count(DISTINCT admission_id) AS total_admissions,
        count(*) FILTER (readmission_within_30days = 1) AS num_readmissions,
        max(admission_date) AS last_admission_date,
        trunc(epoch(TIMESTAMP '2024-12-31' - max(admission_date)) / 86400)::BIGINT AS days_since_last_admission,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los,
        count(*) FILTER (icu_stay_flag = 1) AS icu_admissions,
        count(DISTINCT condition_id) AS num_chronic_conditions,
        sum(total_charges)::DOUBLE AS lifetime_costs
    FROM patients JOIN admissions USING (patient_id)
    LEFT JOIN billing USING (admission_id) LEFT JOIN patient_medical_history USING (patient_id)
    WHERE admission_date >= TIMESTAMP '2022-12-31'
    GROUP BY ALL
)
SELECT *, least(20, 4 * total_admissions) + 15 * num_readmissions + 10 * icu_admissions + 5 * num_chronic_conditions
    + if(current_age > 75, 15, if(current_age > 65, 10, 5))
    + if(avg_los > 10, 15, if(avg_los > 5, 10, 5)) AS risk_score
FROM profiles
