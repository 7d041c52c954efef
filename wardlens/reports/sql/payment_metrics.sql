SELECT hospital_name, payment_status, count(*) AS num_bills,
    sum(total_charges)::DOUBLE AS total_billed,
    sum(insurance_covered)::DOUBLE AS insurance_collected,
    sum(patient_responsibility)::DOUBLE AS patient_owed,
    if(payment_status = 'Paid', patient_owed, 0) AS patient_collected,
    if(payment_status IN ('Partial', 'Pending', 'Outstanding'), patient_owed, 0) AS outstanding_amount,
    round(10 * sum(payment_date - billing_date) / count(payment_date - billing_date)) / 10 AS avg_days_to_payment
FROM billing JOIN admissions USING (admission_id) JOIN hospitals USING (hospital_id)
WHERE billing_date >= DATE '2023-12-31'
GROUP BY 1, 2
