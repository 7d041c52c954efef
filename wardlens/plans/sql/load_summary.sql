SELECT (SELECT count(*) FROM patients) AS num_patients, (SELECT count(*) FROM hospitals) AS num_hospitals,
    (SELECT count(*) FROM departments) AS num_departments, count(*) AS num_admissions,
    (SELECT count(*) FROM billing) AS num_bills,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / nullif(count(*), 0)) / 100
        AS readmission_rate_30day,
    round(10000 * count(*) FILTER (readmission_flag = 1) / nullif(count(*), 0)) / 100 AS readmission_rate_90day
FROM admissions
