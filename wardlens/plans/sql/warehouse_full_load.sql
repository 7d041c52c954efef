WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), linked AS (
    SELECT stay.*, earlier.admission_id AS earlier_id,
        date_diff('microsecond', earlier.planned, stay.admission_date) // 86400000000 AS gap_days
    FROM stays stay
    LEFT JOIN stays earlier ON earlier.patient_id = stay.patient_id AND earlier.planned < stay.admission_date
    QUALIFY row_number() OVER (PARTITION BY stay.admission_id ORDER BY earlier.planned DESC, earlier.intake_seq) = 1
)
SELECT (SELECT count(*) FROM patients) AS num_patients, (SELECT count(*) FROM hospitals) AS num_hospitals,
    (SELECT count(*) FROM departments) AS num_departments, count(*) AS num_admissions, count(*) AS num_bills,
    (SELECT count(*) FROM messages) - count(*) AS num_rejected,
    round(10000 * count(*) FILTER (gap_days <= 30) / nullif(count(*), 0)) / 100 AS readmission_rate_30day,
    round(10000 * count(*) FILTER (gap_days <= 90) / nullif(count(*), 0)) / 100 AS readmission_rate_90day
FROM linked
