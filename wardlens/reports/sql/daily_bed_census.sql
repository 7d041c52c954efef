WITH calendar AS (
    SELECT hospitals.*, DATE '2024-01-01' + number::INT AS day FROM hospitals, range(366) numbers(number)
), stays AS (
    SELECT hospital_id, admission_date::DATE AS came, discharge_date::DATE AS went
    FROM admissions
    WHERE admission_date <= coalesce(discharge_date, admission_date)
)
SELECT hospital_id, day, count(*) FILTER (came = day) AS admitted, count(*) FILTER (went = day) AS discharged,
    count(*) FILTER (came <= day AND coalesce(went > day, true)) AS census,
    round(10000 * census / nullif(total_beds, 0)) / 100 AS occupancy_rate
FROM calendar LEFT JOIN stays USING (hospital_id)
GROUP BY hospital_id, day, total_beds
