WITH bills AS (
    SELECT *, DATE '2024-12-31' - billing_date AS age
    FROM billing JOIN admissions USING (admission_id) JOIN hospitals USING (hospital_id)
    WHERE payment_status IN ('Partial', 'Pending', 'Outstanding')
)
SELECT hospital_id, if(age <= 30, '0-30', if(age <= 60, '31-60', if(age <= 90, '61-90', 'over 90'))) AS age_bucket,
    count(*) AS num_bills, count(DISTINCT patient_id) AS num_patients,
    coalesce(sum(patient_responsibility), 0)::DOUBLE AS outstanding_amount, max(age) AS oldest_days
FROM bills
WHERE age >= 0
GROUP BY ALL
