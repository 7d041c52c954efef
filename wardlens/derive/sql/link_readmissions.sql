WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), linked AS (
    SELECT stay.*, earlier.admission_id AS earlier_id, earlier.planned AS last_discharge_date,
        date_diff('microsecond', earlier.planned, stay.admission_date) // 86400000000 AS gap_days
    FROM stays stay
    LEFT JOIN stays earlier ON earlier.patient_id = stay.patient_id AND earlier.planned < stay.admission_date
    QUALIFY row_number() OVER (PARTITION BY stay.admission_id ORDER BY earlier.planned DESC, earlier.intake_seq) = 1
)
SELECT admission_id, patient_id, last_discharge_date, gap_days,
    if(gap_days <= 90, earlier_id, NULL) AS previous_admission_id,
    if(gap_days <= 90, 1, 0)::BIGINT AS readmission_flag,
    if(gap_days <= 30, 1, 0)::BIGINT AS readmission_within_30days
FROM linked
