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
), merged_bills AS (
    SELECT * EXCLUDE (line_seq) FROM (FROM billing UNION ALL BY NAME FROM well_formed)
    QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY line_seq DESC NULLS LAST) = 1
), messages AS (
    FROM stay_corrections QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), timeline AS (
    SELECT admission_id, patient_id, hospital_id, admission_date, planned, days AS length_of_stay_days, mortality_flag,
        if(mortality_flag = 1, admission_date + to_days(days_to_death), planned) AS discharge_date,
        floor((admission_date::DATE - date_of_birth) / 365)::BIGINT AS patient_age_at_admission,
        if(icu_stay_flag = 1 AND days > 1, least(greatest(coalesce(raw_icu_days, 1), 1), days // 2), 0) AS icu_days
    FROM stays LEFT JOIN patients USING (patient_id)
    UNION ALL BY NAME
    SELECT *, admission_date + to_days(if(length_of_stay_days < 1, 1, length_of_stay_days)) AS planned
    FROM admissions ANTI JOIN stays USING (admission_id)
), touched AS (
    SELECT patient_id FROM stays UNION SELECT patient_id FROM admissions SEMI JOIN stays USING (admission_id)
), linked AS (
    SELECT stay.*, earlier.admission_id AS earlier_id, stay.patient_id IN (FROM touched) AS is_touched,
        date_diff('microsecond', earlier.planned, stay.admission_date) // 86400000000 AS gap_days
    FROM timeline stay
    LEFT JOIN timeline earlier ON earlier.patient_id = stay.patient_id AND earlier.planned < stay.admission_date
    QUALIFY row_number() OVER (
        PARTITION BY stay.admission_id ORDER BY earlier.planned DESC, length(earlier.admission_id), earlier.admission_id
    ) = 1
), merged_stays AS (
    SELECT * REPLACE (
        if(is_touched, if(gap_days <= 90, earlier_id, NULL), previous_admission_id) AS previous_admission_id,
        if(is_touched, if(gap_days <= 90, 1, 0), readmission_flag)::BIGINT AS readmission_flag,
        if(is_touched, if(gap_days <= 30, 1, 0), readmission_within_30days)::BIGINT AS readmission_within_30days
    )
    FROM linked
), staged_stays AS (
    SELECT *, unnest(['published', 'merged']) AS stage FROM admissions
    UNION ALL BY NAME SELECT *, 'reopened' AS stage FROM merged_stays
), staged_bills AS (
    SELECT *, 'published' AS stage FROM billing
    UNION ALL BY NAME SELECT *, unnest(['merged', 'reopened']) AS stage FROM merged_bills
)
SELECT stage, hospital_id, hospital_name, city, state,
    count(DISTINCT admission_id) AS total_admissions,
    count(DISTINCT patient_id) AS unique_patients,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_length_of_stay,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / count(*)) / 100 AS readmission_rate_30day,
    round(10000 * count(*) FILTER (mortality_flag = 1) / count(*)) / 100 AS mortality_rate,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_charges_per_admission,
    sum(total_charges)::DOUBLE AS total_revenue,
    total_beds::BIGINT AS total_beds,
    round(10000 * count(DISTINCT admission_id) * sum(length_of_stay_days)
        / nullif(count(length_of_stay_days) * 365 * any_value(total_beds), 0)) / 100 AS bed_occupancy_rate
FROM staged_stays JOIN hospitals USING (hospital_id) LEFT JOIN staged_bills USING (stage, admission_id)
WHERE admission_date >= TIMESTAMP '2023-12-31'
GROUP BY ALL
