WITH dumps(extract_name, row_count) AS (
    SELECT 'patients', count(*) FROM patients
    UNION ALL SELECT 'hospitals', count(*) FROM hospitals
    UNION ALL SELECT 'departments', count(*) FROM departments
    UNION ALL SELECT 'medical_conditions', count(*) FROM medical_conditions
    UNION ALL SELECT 'admissions', count(*) FROM admissions
    UNION ALL SELECT 'billing', count(*) FROM billing
), extracts(extract_name, row_count, header) AS (
    SELECT extract_name, row_count, string_agg(column_name, ',' ORDER BY ordinal_position)
    FROM dumps JOIN information_schema.columns ON table_name = extract_name
    GROUP BY ALL
    UNION ALL
    SELECT 'hospital_kpis', count(*), 'hospital_id,hospital_name,city,state,total_beds,total_admissions,'
        || 'unique_patients,avg_length_of_stay,readmission_rate_30day,avg_charges_per_admission'
    FROM hospitals
    UNION ALL
    SELECT 'readmission_by_diagnosis', count(*),
        'condition_name,category,total_admissions,readmissions_30day,readmission_rate,avg_los'
    FROM (
        SELECT 1 FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
        GROUP BY condition_name, category HAVING count(*) >= 10
    )
    UNION ALL
    SELECT 'monthly_revenue', count(DISTINCT [last_day(admission_date)]),
        'year_month,year,month,total_admissions,total_revenue,avg_revenue_per_admission'
    FROM admissions JOIN billing USING (admission_id)
)
SELECT extract_name, upper(header) AS header, row_count, NULL::VARCHAR AS error FROM extracts
