WITH stays AS (
    SELECT *, (SELECT sum(total_charges) FROM billing WHERE billing.admission_id = stay.admission_id) AS charges
    FROM admissions stay JOIN hospitals USING (hospital_id)
    WHERE admission_date >= TIMESTAMP '2023-12-31'
), levels(level_name, depth) AS (
    VALUES ('network', 0), ('state', 1), ('hospital', 2), ('department', 3)
)
SELECT level_name,
    CASE WHEN depth >= 1 THEN state END AS state,
    CASE WHEN depth >= 2 THEN hospital_id END AS hospital_id,
    CASE WHEN depth >= 3 THEN department_id END AS department_id,
    count(*) AS total_admissions,
    count(DISTINCT patient_id) AS unique_patients,
    count(*) FILTER (readmission_within_30days = 1) AS readmissions_30day,
    coalesce(sum(charges), 0)::DOUBLE AS total_revenue
FROM stays, levels
GROUP BY 1, 2, 3, 4
