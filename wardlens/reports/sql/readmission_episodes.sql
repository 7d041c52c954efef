WITH RECURSIVE stays AS (
    SELECT *, (SELECT sum(total_charges) FROM billing WHERE billing.admission_id = stay.admission_id) AS charges
    FROM admissions stay
), walk AS (
    SELECT *, admission_id AS root_admission_id, patient_id AS root_patient_id, 1::BIGINT AS depth
    FROM stays
    WHERE NOT EXISTS (FROM admissions parent WHERE parent.admission_id = stays.previous_admission_id)
    UNION ALL
    SELECT stays.*, root_admission_id, root_patient_id, depth + 1
    FROM walk JOIN stays ON stays.previous_admission_id = walk.admission_id
)
SELECT root_admission_id, root_patient_id AS patient_id, count(*) AS num_stays, max(depth) AS max_depth,
    count(DISTINCT hospital_id) AS num_hospitals, max(discharge_date) AS last_discharge_date,
    sum(length_of_stay_days)::BIGINT AS bed_days, sum(charges)::DOUBLE AS total_charges
FROM walk
GROUP BY 1, 2
