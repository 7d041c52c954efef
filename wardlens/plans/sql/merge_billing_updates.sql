WITH well_formed AS (
    SELECT line_seq, f[1] AS billing_id, nullif(f[2], '') AS admission_id,
        try_cast(f[3] AS DECIMAL(12, 2)) AS total_charges, try_cast(f[4] AS DECIMAL(12, 2)) AS insurance_covered,
        try_cast(f[5] AS DECIMAL(12, 2)) AS patient_responsibility, nullif(f[6], '') AS payment_status,
        try_cast(f[7] AS DATE) AS billing_date, try_cast(f[8] AS DATE) AS payment_date
    FROM (SELECT line_seq, string_split(line_text, ',') AS f FROM billing_csv_lines)
    WHERE len(f) = 8 AND f[1] <> ''
        AND list_bool_and([regexp_full_match(amount, '(-?\d{1,10}(\.\d\d?)?)?') FOR amount IN f[3:5]])
        AND list_bool_and([
            day = '' OR (length(day) = 10 AND try_cast(day AS DATE)::VARCHAR IS NOT DISTINCT FROM day) FOR day IN f[7:8]
        ])
), merged AS (
    SELECT * EXCLUDE (line_seq) FROM (FROM billing UNION ALL BY NAME FROM well_formed)
    QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY line_seq DESC NULLS LAST) = 1
)
SELECT billing_id, admission_id, total_charges::DOUBLE AS total_charges, insurance_covered::DOUBLE AS insurance_covered,
    patient_responsibility::DOUBLE AS patient_responsibility, payment_status, billing_date, payment_date,
    CASE WHEN billing_id NOT IN (SELECT billing_id FROM billing) THEN 'inserted'
        WHEN billing_id IN (SELECT billing_id FROM (FROM merged EXCEPT FROM billing)) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM merged
