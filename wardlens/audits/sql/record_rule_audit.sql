WITH stays AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (discharge_date < admission_date) AS discharge_before_admission,
        count(*) FILTER (length_of_stay_days < 1) AS length_below_one,
        count(*) FILTER (icu_days > length_of_stay_days / 2) AS icu_days_too_many,
        count(*) FILTER (icu_days > 0 AND icu_stay_flag IS DISTINCT FROM 1) AS icu_days_without_flag,
        count(*) FILTER (readmission_within_30days = 1 AND readmission_flag IS DISTINCT FROM 1)
            AS flag30_without_flag90,
        count(*) FILTER ((readmission_flag IS DISTINCT FROM 1) <> (previous_admission_id IS NULL))
            AS link_flag_mismatch,
        count(*) FILTER ((mortality_flag IS DISTINCT FROM 1) <> (discharge_disposition IS DISTINCT FROM 'Expired'))
            AS death_mismatch
    FROM admissions
), bills AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (abs(insurance_covered + patient_responsibility - total_charges) > 0.01) AS shares_mismatch,
        count(*) FILTER (coalesce(payment_status, '') NOT IN ('Paid', 'Partial', 'Pending', 'Outstanding'))
            AS unknown_status,
        count(*) FILTER ((payment_status IS DISTINCT FROM 'Paid') <> (payment_date IS NULL)) AS payment_date_mismatch,
        count(*) FILTER (payment_date < billing_date) AS paid_before_billed
    FROM billing
)
SELECT rule_name, rows_checked, violations FROM stays UNPIVOT (violations FOR rule_name IN (* EXCLUDE (rows_checked)))
UNION ALL
SELECT rule_name, rows_checked, violations FROM bills UNPIVOT (violations FOR rule_name IN (* EXCLUDE (rows_checked)))
