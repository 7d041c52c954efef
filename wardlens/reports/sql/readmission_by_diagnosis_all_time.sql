SELECT condition_name, category, count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30days = 1) AS readmissions_30day,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / count(*)) / 100 AS readmission_rate,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los
FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
GROUP BY ALL
HAVING count(*) >= 10
