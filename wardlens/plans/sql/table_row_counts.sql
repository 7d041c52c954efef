SELECT 'admissions' AS table_name, count(*) AS row_count FROM admissions
UNION ALL SELECT 'billing', count(*) FROM billing
UNION ALL SELECT 'billing_csv_lines', count(*) FROM billing_csv_lines
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'hospitals', count(*) FROM hospitals
UNION ALL SELECT 'lab_results', count(*) FROM lab_results
UNION ALL SELECT 'medical_conditions', count(*) FROM medical_conditions
UNION ALL SELECT 'patient_medical_history', count(*) FROM patient_medical_history
UNION ALL SELECT 'patient_medications', count(*) FROM patient_medications
UNION ALL SELECT 'patient_procedures', count(*) FROM patient_procedures
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'stay_intake', count(*) FROM stay_intake
