WITH messages AS (
    FROM stay_intake QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), priced AS (
    SELECT admission_date, 2500 * days + coalesce(ancillary, 0) + if(icu_stay_flag = 1, 5000, 0) AS charges FROM stays
)
SELECT strftime(admission_date, '%Y-%m') AS year_month, year(admission_date) AS year, month(admission_date) AS month,
    count(*) AS total_admissions, sum(charges)::DOUBLE AS total_revenue,
    round(100 * sum(charges) / count(charges)) / 100 AS avg_revenue_per_admission
FROM priced
GROUP BY ALL
