WITH profiles AS (
    SELECT patient_id, trunc((DATE '2024-12-31' - date_of_birth) / 365.25)::BIGINT AS current_age,
        last(hospital_id ORDER BY admission_date, admission_id) AS hospital_id,
        count(*) AS total_admissions,
        count(*) FILTER (readmission_within_30days = 1) AS num_readmissions,
        count(*) FILTER (icu_stay_flag = 1) AS icu_admissions,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los,
        (SELECT count(DISTINCT condition_id) FROM patient_medical_history WHERE patient_id = patients.patient_id)
            AS num_chronic_conditions
    FROM patients JOIN admissions USING (patient_id)
    WHERE admission_date >= TIMESTAMP '2022-12-31'
    GROUP BY 1, 2
), scored AS (
    SELECT hospital_id, patient_id,
        least(20, 4 * total_admissions) + 15 * num_readmissions + 10 * icu_admissions + 5 * num_chronic_conditions
            + if(current_age > 75, 15, if(current_age > 65, 10, 5))
            + if(avg_los > 10, 15, if(avg_los > 5, 10, 5)) AS risk_score
    FROM profiles JOIN hospitals USING (hospital_id)
)
SELECT hospital_id, row_number() OVER (PARTITION BY hospital_id ORDER BY risk_score DESC, patient_id) AS risk_rank,
    patient_id, risk_score
FROM scored
QUALIFY risk_rank <= 20
