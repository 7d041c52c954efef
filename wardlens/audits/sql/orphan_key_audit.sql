WITH links(child_table, child_column, parent_table, entries) AS (
    SELECT 'departments', 'hospital_id', 'hospitals', list(hospital_id) FROM departments
    UNION ALL
    SELECT 'admissions', 'patient_id', 'patients', list(patient_id) FROM admissions
    UNION ALL
    SELECT 'admissions', 'hospital_id', 'hospitals', list(hospital_id) FROM admissions
    UNION ALL
    SELECT 'admissions', 'department_id', 'departments', list(department_id) FROM admissions
    UNION ALL
    SELECT 'admissions', 'primary_diagnosis_id', 'medical_conditions', list(primary_diagnosis_id) FROM admissions
    UNION ALL
    SELECT 'admissions', 'previous_admission_id', 'admissions', list(previous_admission_id) FROM admissions
    UNION ALL
    SELECT 'billing', 'admission_id', 'admissions', list(admission_id) FROM billing
    UNION ALL
    SELECT 'patient_procedures', 'admission_id', 'admissions', list(admission_id) FROM patient_procedures
    UNION ALL
    SELECT 'patient_medications', 'admission_id', 'admissions', list(admission_id) FROM patient_medications
    UNION ALL
    SELECT 'lab_results', 'admission_id', 'admissions', list(admission_id) FROM lab_results
    UNION ALL
    SELECT 'patient_medical_history', 'patient_id', 'patients', list(patient_id) FROM patient_medical_history
    UNION ALL
    SELECT 'patient_medical_history', 'condition_id', 'medical_conditions', list(condition_id)
    FROM patient_medical_history
), ids(parent_table, id) AS (
    SELECT 'hospitals', hospital_id FROM hospitals
    UNION ALL SELECT 'departments', department_id FROM departments
    UNION ALL SELECT 'patients', patient_id FROM patients
    UNION ALL SELECT 'medical_conditions', condition_id FROM medical_conditions
    UNION ALL SELECT 'admissions', admission_id FROM admissions
), orphans AS (
    SELECT child_table, child_column, count(id) AS found_rows, count(DISTINCT id) AS found_keys
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS id FROM links) ANTI JOIN ids USING (parent_table, id)
    GROUP BY ALL
)
SELECT child_table, child_column, coalesce(len(entries), 0) AS total_rows,
    total_rows - coalesce(list_count(entries), 0) AS null_rows,
    coalesce(found_rows, 0) AS orphan_rows, coalesce(found_keys, 0) AS orphan_keys
FROM links LEFT JOIN orphans USING (child_table, child_column)
