SELECT hospital_name, department_name,
    count(DISTINCT admission_id) AS total_icu_admissions,
    round(100 * sum(icu_days) / count(icu_days)) / 100 AS avg_icu_days,
    round(10000 * count(*) FILTER (mortality_flag = 1) / count(*)) / 100 AS icu_mortality_rate,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / count(*)) / 100 AS icu_readmission_rate,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_cost_per_icu_stay
FROM admissions JOIN hospitals USING (hospital_id) JOIN departments USING (department_id)
LEFT JOIN billing USING (admission_id)
WHERE admission_date >= TIMESTAMP '2023-12-31' AND icu_stay_flag = 1
GROUP BY ALL
