SELECT hospital_id, hospital_name, city, state, total_beds::BIGINT AS total_beds,
    count(DISTINCT admission_id) AS total_admissions,
    count(DISTINCT patient_id) AS unique_patients,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_length_of_stay,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / nullif(count(admission_id), 0)) / 100
        AS readmission_rate_30day,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charges_per_admission
FROM hospitals LEFT JOIN admissions USING (hospital_id) LEFT JOIN billing USING (admission_id)
GROUP BY ALL
