SELECT hospital_id, strftime(admission_date, '%Y-%m') AS year_month, count(*) AS num_bills,
    count(DISTINCT admission_id) AS total_admissions, sum(total_charges)::DOUBLE AS total_revenue,
    sum(insurance_covered)::DOUBLE AS insurance_revenue, sum(patient_responsibility)::DOUBLE AS patient_revenue
FROM admissions JOIN billing USING (admission_id)
WHERE admission_date IS NOT NULL
GROUP BY ALL
