WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), totals AS (
    SELECT hospital_id, count(*) AS stays, count(*) FILTER (icu_stay_flag = 1) AS icu_stays,
        sum(if(icu_stay_flag = 1 AND days > 1, least(greatest(coalesce(raw_icu_days, 1), 1), days // 2), 0))::BIGINT
            AS icu_days,
        sum(2500 * days + coalesce(ancillary, 0)) AS base
    FROM stays
    GROUP BY ALL
)
SELECT * EXCLUDE (base), (base + 5000 * icu_stays)::DOUBLE AS charges_by_flag,
    (base + 5000 * icu_days)::DOUBLE AS charges_by_days, (5000 * (icu_days - icu_stays))::DOUBLE AS difference
FROM totals
