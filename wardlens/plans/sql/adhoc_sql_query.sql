SELECT hospital_type, discharge_disposition, count(*) AS total_admissions, sum(length_of_stay_days)::BIGINT AS bed_days
FROM admissions JOIN hospitals USING (hospital_id)
WHERE admission_type = 'Emergency' AND admission_date >= TIMESTAMP '2024-01-01'
GROUP BY ALL
