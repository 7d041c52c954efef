WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), touched AS (
    SELECT patient_id FROM stays UNION SELECT patient_id FROM admissions SEMI JOIN stays USING (admission_id)
), timeline AS (
    SELECT admission_id, patient_id, admission_date, planned, 'loaded' AS outcome FROM stays
    UNION ALL BY NAME
    SELECT *, admission_date + to_days(if(length_of_stay_days < 1, 1, length_of_stay_days)) AS planned,
        'relinked' AS outcome
    FROM admissions SEMI JOIN touched USING (patient_id) ANTI JOIN stays replaced USING (admission_id)
), linked AS (
    SELECT stay.*, date_diff('microsecond', earlier.planned, stay.admission_date) // 86400000000 AS gap_days,
        if(gap_days <= 90, earlier.admission_id, NULL) AS parent_id
    FROM timeline stay
    LEFT JOIN timeline earlier ON earlier.patient_id = stay.patient_id AND earlier.planned < stay.admission_date
    QUALIFY row_number() OVER (
        PARTITION BY stay.admission_id ORDER BY earlier.planned DESC, length(earlier.admission_id), earlier.admission_id
    ) = 1
)
SELECT admission_id, patient_id, outcome, parent_id AS previous_admission_id,
    if(gap_days <= 90, 1, 0)::BIGINT AS readmission_flag,
    if(gap_days <= 30, 1, 0)::BIGINT AS readmission_within_30days
FROM linked
WHERE outcome = 'loaded' OR linked.previous_admission_id IS DISTINCT FROM parent_id
    OR linked.readmission_flag IS DISTINCT FROM if(gap_days <= 90, 1, 0)
    OR linked.readmission_within_30days IS DISTINCT FROM if(gap_days <= 30, 1, 0)
