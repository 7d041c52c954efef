WITH stays AS (
    SELECT condition_name, length_of_stay_days AS days
    FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
    WHERE admission_date >= TIMESTAMP '2023-12-31'
), summaries AS (
    SELECT condition_name, count(*) AS total_cases, round(100 * sum(days) / count(days)) / 100 AS avg_los,
        if(count(days) = 1, 0, round(stddev_samp(days), 2)) AS std_dev, quantile_cont(days, [0.25, 0.5, 0.75]) AS q
    FROM stays
    GROUP BY ALL
)
SELECT * EXCLUDE (q), q[2] AS median_los, q[1] AS q1_los, q[3] AS q3_los,
    round(q[3] + 1.5 * (q[3] - q[1]), 2) AS upper_outlier_threshold,
    round(q[1] - 1.5 * (q[3] - q[1]), 2) AS lower_outlier_threshold
FROM summaries
