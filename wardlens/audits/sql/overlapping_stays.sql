WITH stays AS (
    SELECT admission_id, patient_id, admission_date AS came, discharge_date AS went FROM admissions WHERE went > came
)
SELECT stay.admission_id, patient_id, count(*) AS num_overlaps,
    count(*) FILTER (other.came = stay.came AND other.went = stay.went) AS num_same_times
FROM stays stay JOIN stays other USING (patient_id)
WHERE other.admission_id <> stay.admission_id AND other.came < stay.went AND stay.came < other.went
GROUP BY ALL
