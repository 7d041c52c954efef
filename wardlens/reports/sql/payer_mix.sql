WITH payers AS (
    SELECT hospital_id, insurance_provider,
        count(DISTINCT admission_id) AS total_admissions, count(DISTINCT admissions.patient_id) AS unique_patients,
        coalesce(sum(total_charges), 0) AS charges, coalesce(sum(insurance_covered), 0) AS covered
    FROM billing JOIN admissions USING (admission_id) JOIN hospitals USING (hospital_id)
    LEFT JOIN patients USING (patient_id)
    WHERE admission_date >= TIMESTAMP '2023-12-31'
    GROUP BY ALL
)
SELECT * EXCLUDE (charges, covered), charges::DOUBLE AS total_revenue, covered::DOUBLE AS insurance_revenue,
    round(1000000 * covered / nullif(100 * charges, 0)) / 100 AS covered_pct,
    round(1000000 * charges / nullif(100 * sum(charges) OVER (PARTITION BY hospital_id), 0)) / 100 AS revenue_share_pct
FROM payers
