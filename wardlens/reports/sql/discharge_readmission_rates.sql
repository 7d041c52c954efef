SELECT stay.hospital_id, stay.discharge_disposition,
    count(DISTINCT stay.admission_id) AS discharges,
    count(DISTINCT back.previous_admission_id) AS readmitted,
    count(DISTINCT back.previous_admission_id) FILTER (back.hospital_id <> stay.hospital_id) AS readmitted_elsewhere,
    round(10000 * readmitted / discharges) / 100 AS readmission_rate
FROM admissions stay
LEFT JOIN admissions back ON back.previous_admission_id = stay.admission_id
    AND back.admission_id <> stay.admission_id AND back.readmission_within_30days = 1
WHERE stay.discharge_date < TIMESTAMP '2024-12-01' AND stay.mortality_flag IS DISTINCT FROM 1
GROUP BY 1, 2
