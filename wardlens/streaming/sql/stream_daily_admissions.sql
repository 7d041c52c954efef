WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
)
SELECT hospital_id, admission_date::DATE AS day, count(*) AS daily_admissions,
    count(*) FILTER (icu_stay_flag = 1) AS icu_admissions, count(*) FILTER (mortality_flag = 1) AS deaths,
    count(*) FILTER (received_at > admission_date + INTERVAL 720 HOURS) AS late_admissions
FROM messages
WHERE admission_date IS NOT NULL
GROUP BY ALL
