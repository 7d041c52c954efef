WITH returns AS (
    SELECT parent.hospital_id AS from_hospital_id, stay.hospital_id AS to_hospital_id, stay.readmission_within_30days,
        (SELECT sum(total_charges) FROM billing WHERE billing.admission_id = stay.admission_id) AS charges
    FROM admissions stay JOIN admissions parent ON parent.admission_id = stay.previous_admission_id
    WHERE parent.admission_id <> stay.admission_id AND parent.hospital_id IS NOT NULL AND stay.hospital_id IS NOT NULL
)
SELECT from_hospital_id, to_hospital_id, count(*) AS num_returns,
    count(*) FILTER (readmission_within_30days = 1) AS returns_30day,
    sum(charges)::DOUBLE AS total_charges,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY from_hospital_id)) / 100 AS share_pct
FROM returns
GROUP BY 1, 2
