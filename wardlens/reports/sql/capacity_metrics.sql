WITH usage AS (
    SELECT department_id, hospital_name, department_name, departments.total_beds::BIGINT AS beds,
        count(*) AS stays, sum(length_of_stay_days) AS days, count(length_of_stay_days) AS measured
    FROM departments JOIN hospitals USING (hospital_id) JOIN admissions USING (department_id)
    WHERE admission_date >= TIMESTAMP '2023-12-31'
    GROUP BY ALL
)
SELECT hospital_name, department_name, beds AS total_beds, stays AS total_admissions_ytd,
    round(100 * days / measured) / 100 AS avg_los,
    round(10000 * days / nullif(365 * beds, 0)) / 100 AS occupancy_rate,
    round(100 * stays / nullif(beds, 0)) / 100 AS bed_turnover_ratio,
    round(10 * beds * (365 * beds - days) / nullif(365 * beds, 0)) / 10 AS avg_available_beds,
    round((365 * beds - days) * measured / nullif(days, 0)) AS potential_additional_admissions
FROM usage
