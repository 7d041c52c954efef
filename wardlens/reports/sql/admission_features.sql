SELECT DISTINCT admission_id, patient_id,
    readmission_within_30days::BIGINT AS readmission_within_30days,
    patient_age_at_admission::BIGINT AS patient_age_at_admission,
    length_of_stay_days::BIGINT AS length_of_stay_days,
    icu_stay_flag::BIGINT AS icu_stay_flag,
    icu_days::BIGINT AS icu_days,
    category AS diagnosis_category,
    total_charges::DOUBLE AS total_charges,
    (SELECT count(DISTINCT procedure_id) FROM patient_procedures WHERE admission_id = stay.admission_id)
        AS num_procedures,
    (SELECT count(DISTINCT medication_id) FROM patient_medications WHERE admission_id = stay.admission_id)
        AS num_medications,
    (SELECT count(DISTINCT lab_result_id) FROM lab_results
        WHERE admission_id = stay.admission_id AND abnormal_flag <> 'Normal') AS abnormal_labs
FROM admissions stay JOIN medical_conditions ON condition_id = primary_diagnosis_id
LEFT JOIN billing USING (admission_id)
