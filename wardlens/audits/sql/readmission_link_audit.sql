WITH timeline AS (
    SELECT *, admission_date + to_days(if(length_of_stay_days < 1, 1, length_of_stay_days)) AS planned FROM admissions
), linked AS (
    SELECT stay.*, date_diff('microsecond', earlier.planned, stay.admission_date) // 86400000000 AS gap_days,
        if(gap_days <= 90, earlier.admission_id, NULL) AS parent_id
    FROM timeline stay
    LEFT JOIN timeline earlier ON earlier.patient_id = stay.patient_id AND earlier.planned < stay.admission_date
    QUALIFY row_number() OVER (
        PARTITION BY stay.admission_id ORDER BY earlier.planned DESC, length(earlier.admission_id), earlier.admission_id
    ) = 1
)
SELECT hospital_id, count(*) AS stays,
    count(*) FILTER (parent_id IS NOT DISTINCT FROM previous_admission_id) AS agreeing,
    count(parent_id) FILTER (previous_admission_id IS NULL) AS missing_links,
    count(previous_admission_id) FILTER (parent_id IS NULL) AS spurious_links,
    count(*) FILTER (parent_id <> previous_admission_id) AS wrong_links,
    count(*) FILTER (readmission_within_30days = 1) AS stored_30day,
    count(*) FILTER (gap_days <= 30) AS true_30day
FROM linked
GROUP BY hospital_id
