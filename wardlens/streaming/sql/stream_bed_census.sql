WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), spans AS (
    SELECT hospital_id, admission_date::DATE AS first_day,
        if(mortality_flag = 1, coalesce(days_to_death, days), days) AS nights
    FROM stays
), covered AS (
    SELECT *, unnest(range(nights + 1)) AS night FROM spans WHERE nights >= 0
)
SELECT hospital_id, first_day + night::INT AS day, count(*) FILTER (night = 0) AS admitted,
    count(*) FILTER (night = nights) AS discharged, count(*) FILTER (night < nights) AS census,
    round(10000 * count(*) FILTER (night < nights) / nullif(any_value(total_beds), 0)) / 100 AS occupancy_rate
FROM covered LEFT JOIN hospitals USING (hospital_id)
GROUP BY 1, 2
