SELECT admission_id, intake_seq, received_at, patient_id, hospital_id, admission_date, raw_los::DOUBLE AS raw_los,
    payment_status, (patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL)::BIGINT AS loadable
FROM stay_intake
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
