WITH stays AS (
    SELECT *, avg(length_of_stay_days) OVER (PARTITION BY primary_diagnosis_id) AS usual_days
    FROM admissions
    WHERE admission_date >= TIMESTAMP '2023-12-31' AND hospital_id IS NOT NULL AND attending_physician IS NOT NULL
        AND primary_diagnosis_id IS NOT NULL AND length_of_stay_days IS NOT NULL
)
SELECT hospital_id, attending_physician, count(*) AS total_admissions,
    avg(length_of_stay_days) AS avg_los,
    avg(usual_days) AS expected_los,
    avg_los / nullif(expected_los, 0) AS los_index,
    100 * count(*) FILTER (readmission_within_30days = 1) / count(*) AS readmission_rate,
    100 * count(*) FILTER (mortality_flag = 1) / count(*) AS mortality_rate
FROM stays
GROUP BY hospital_id, attending_physician
