WITH stays AS (
    SELECT department_id, admission_date AS came, coalesce(discharge_date, TIMESTAMP '9999-12-31') AS went
    FROM admissions
), moments AS (
    SELECT department_id, TIMESTAMP '2024-01-01' AS moment FROM departments
    UNION SELECT department_id, came FROM stays
    UNION SELECT department_id, went FROM stays
), levels AS (
    SELECT department_id, moment,
        (SELECT count(*) FROM stays WHERE department_id = moments.department_id AND came <= moment AND went > moment)
            AS patients,
        lead(moment, 1, TIMESTAMP '2025-01-01') OVER (PARTITION BY department_id ORDER BY moment) AS until
    FROM moments
    WHERE year(moment) = 2024
)
SELECT department_id, total_beds::BIGINT AS total_beds, max(patients) AS peak_patients,
    first(moment ORDER BY patients DESC, moment) FILTER (patients > 0) AS peak_at,
    sum((patients > total_beds)::INT * date_diff('microsecond', moment, until)) / 3600000000 AS hours_over_capacity
FROM departments JOIN levels USING (department_id)
GROUP BY ALL
