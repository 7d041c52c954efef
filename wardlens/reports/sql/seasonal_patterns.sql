SELECT month(admission_date) AS month_num, rpad(monthname(admission_date), 9, ' ') AS month_name,
    rpad(dayname(admission_date), 9, ' ') AS day_of_week, category AS diagnosis_category,
    count(*) AS admission_count,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY month_num)) / 100 AS pct_of_month_admissions
FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
WHERE admission_date >= TIMESTAMP '2022-12-31'
GROUP BY 1, 2, 3, 4
