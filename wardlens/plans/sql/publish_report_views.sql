-- Each view has one row per group of its report, so counting the groups is enough.
WITH RECURSIVE stays AS (
    SELECT admissions.*, hospital_name, department_name, condition_name, category,
        admission_date >= TIMESTAMP '2023-12-31' AS in_one_year,
        admission_date >= TIMESTAMP '2022-12-31' AS in_two_years,
        hospitals.hospital_id IS NOT NULL AS has_hospital,
        departments.department_id IS NOT NULL AS has_department,
        departments.hospital_id IN (SELECT hospital_id FROM hospitals) AS has_housed_department,
        condition_id IS NOT NULL AS has_diagnosis
    FROM admissions LEFT JOIN hospitals USING (hospital_id) LEFT JOIN departments USING (department_id)
    LEFT JOIN medical_conditions ON condition_id = primary_diagnosis_id
), walk(id, depth) AS (
    SELECT admission_id, 1 FROM stays WHERE has_diagnosis AND previous_admission_id IS NULL
    UNION ALL
    SELECT admission_id, depth + 1 FROM walk JOIN stays ON previous_admission_id = id WHERE has_diagnosis AND depth < 10
)
SELECT 'v_hospital_kpis' AS view_name, 13::BIGINT AS column_count, count(DISTINCT hospital_id) AS row_count
FROM stays WHERE in_one_year AND has_hospital
UNION ALL SELECT 'v_department_performance', 8, count(DISTINCT department_id)
FROM stays WHERE in_one_year AND has_housed_department
UNION ALL SELECT 'v_readmission_by_diagnosis', 7, count(*)
FROM (
    SELECT 1 FROM stays LEFT JOIN billing USING (admission_id) WHERE in_one_year AND has_diagnosis
    GROUP BY condition_name, category HAVING count(*) >= 10
)
UNION ALL SELECT 'v_patient_journey', 10, count(*) FROM walk
UNION ALL SELECT 'v_readmission_risk_factors', 9,
    count(DISTINCT (category, if(icu_stay_flag = 1, 1, 0), if(age < 40, 1, if(age < 60, 2, if(age < 75, 3, 4)))))
FROM (SELECT *, patient_age_at_admission AS age FROM stays) WHERE has_diagnosis
UNION ALL SELECT 'v_monthly_revenue', 11, count(DISTINCT (last_day(admission_date), department_id, hospital_name))
FROM stays JOIN billing USING (admission_id) WHERE in_two_years AND has_hospital AND has_department
UNION ALL SELECT 'v_payment_metrics', 9, count(DISTINCT (hospital_name, payment_status))
FROM stays JOIN billing USING (admission_id) WHERE billing_date >= DATE '2023-12-31' AND has_hospital
UNION ALL SELECT 'v_los_analysis', 9, count(DISTINCT [condition_name]) FROM stays WHERE in_one_year AND has_diagnosis
UNION ALL SELECT 'v_icu_metrics', 7, count(DISTINCT (hospital_name, department_name))
FROM stays WHERE in_one_year AND icu_stay_flag = 1 AND has_hospital AND has_department
UNION ALL SELECT 'v_daily_admission_trends', 6, count(DISTINCT admission_date::DATE) FROM stays WHERE in_two_years
UNION ALL SELECT 'v_seasonal_patterns', 7, count(DISTINCT (month(admission_date), dayname(admission_date), category))
FROM stays WHERE in_two_years AND has_diagnosis
UNION ALL SELECT 'v_high_risk_patients', 12, count(DISTINCT patient_id)
FROM stays JOIN patients USING (patient_id) WHERE in_two_years
UNION ALL SELECT 'v_capacity_metrics', 9, count(DISTINCT department_id)
FROM stays WHERE in_one_year AND has_housed_department
