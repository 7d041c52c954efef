WITH profiles AS (
    SELECT cutoff, patient_id, trunc((cutoff - date_of_birth) / 365.25)::BIGINT AS age, count(*) AS stays,
        count(*) FILTER (readmission_within_30days = 1) AS readmissions, count(*) FILTER (icu_stay_flag = 1) AS icu,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los
    FROM patients JOIN admissions USING (patient_id)
    JOIN (SELECT make_date(2024, range, 1) AS cutoff FROM range(1, 13))
        ON admission_date >= cutoff - INTERVAL 24 MONTH AND admission_date < cutoff
    GROUP BY 1, 2, 3
), scored AS (
    SELECT cutoff,
        least(20, 4 * stays) + 15 * readmissions + 10 * icu
            + 5 * (SELECT count(DISTINCT condition_id) FROM patient_medical_history WHERE patient_id = profiles.patient_id)
            + if(age > 75, 15, if(age > 65, 10, 5)) + if(avg_los > 10, 15, if(avg_los > 5, 10, 5)) AS risk_score,
        EXISTS (
            FROM admissions
            WHERE patient_id = profiles.patient_id AND admission_date >= cutoff AND admission_date < cutoff + 30
        ) AS returned
    FROM profiles
), counted AS (
    SELECT cutoff, risk_score, count(*) AS num_patients, count(*) FILTER (returned) AS num_returned
    FROM scored GROUP BY ALL
)
SELECT *, sum(num_returned) OVER at_least / sum(num_patients) OVER at_least AS hit_rate,
    sum(num_returned) OVER at_least / nullif(sum(num_returned) OVER (PARTITION BY cutoff), 0) AS capture_rate
FROM counted
WINDOW at_least AS (PARTITION BY cutoff ORDER BY risk_score DESC)
