SELECT department_id, department_name, hospital_name,
    count(DISTINCT admission_id) AS total_admissions,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / count(*)) / 100 AS readmission_rate,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_revenue_per_admission,
    round(10000 * count(DISTINCT admission_id) * sum(length_of_stay_days)
        / nullif(count(length_of_stay_days) * 365 * any_value(departments.total_beds), 0)) / 100 AS utilization_rate
FROM departments JOIN hospitals USING (hospital_id)
JOIN admissions USING (department_id) LEFT JOIN billing USING (admission_id)
WHERE admission_date >= TIMESTAMP '2023-12-31'
GROUP BY ALL
