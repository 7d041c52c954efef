WITH stays AS (
    SELECT admission_id, hospital_id, condition_name, length_of_stay_days::BIGINT AS days,
        quantile_cont(length_of_stay_days, [0.25, 0.75]) OVER (PARTITION BY condition_name) AS q
    FROM admissions JOIN medical_conditions ON condition_id = primary_diagnosis_id
    WHERE admission_date >= TIMESTAMP '2023-12-31'
), fenced AS (
    SELECT *, q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high FROM stays
)
SELECT admission_id, hospital_id, condition_name, days AS length_of_stay_days, if(days > high, 'high', 'low') AS side,
    if(days > high, high, low) AS threshold, abs(days - threshold) AS days_beyond
FROM fenced
WHERE days NOT BETWEEN low AND high
