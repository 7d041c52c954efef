WITH messages AS (
    FROM (SELECT *, 1 AS feed FROM stay_intake UNION ALL SELECT *, 2 FROM stay_corrections)
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY feed DESC, intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), priced AS (
    SELECT *, 2500 * days + coalesce(ancillary, 0) + if(icu_stay_flag = 1, 5000, 0) AS charges,
        charges * coalesce(coverage_rate, 0) AS covered,
        admission_date::DATE + if(mortality_flag = 1, coalesce(days_to_death, 0), days)::INT AS billing_date
    FROM stays ANTI JOIN billing USING (admission_id)
), last_key AS (
    SELECT greatest(90000, max(try_cast(billing_id[2:] AS BIGINT))) AS number
    FROM billing WHERE regexp_full_match(billing_id, 'B[0-9]{1,18}')
)
SELECT 'B' || (number + row_number() OVER (ORDER BY intake_seq, admission_id)) AS billing_id, admission_id,
    charges::DOUBLE AS total_charges, round(covered, 2)::DOUBLE AS insurance_covered,
    round(charges - covered, 2)::DOUBLE AS patient_responsibility, payment_status, billing_date,
    if(payment_status = 'Paid', billing_date + payment_lag, NULL) AS payment_date
FROM priced, last_key
