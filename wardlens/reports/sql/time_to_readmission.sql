WITH followed AS (
    SELECT admission_id, category, discharge_date::DATE AS left_on, least(DATE '2024-12-31' - left_on, 90) AS follow_up
    FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
    WHERE discharge_date::DATE <= DATE '2024-12-31' AND mortality_flag IS DISTINCT FROM 1
), outcomes AS (
    SELECT category, follow_up, (
        SELECT min(admission_date::DATE - left_on) FROM admissions back
        WHERE back.previous_admission_id = followed.admission_id AND back.admission_id <> followed.admission_id
            AND admission_date::DATE - left_on BETWEEN 0 AND follow_up
    ) AS event_day
    FROM followed
), days AS (
    SELECT category AS diagnosis_category, day_number,
        count(*) FILTER (coalesce(event_day, follow_up) >= day_number) AS at_risk,
        count(*) FILTER (event_day = day_number) AS readmitted
    FROM outcomes, range(91) numbers(day_number)
    GROUP BY ALL
)
SELECT *, product(if(at_risk = 0, 1, 1 - readmitted / at_risk))
    OVER (PARTITION BY diagnosis_category ORDER BY day_number) AS survival
FROM days
