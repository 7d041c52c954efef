WITH calendar AS (
    SELECT hospitals.*, DATE '2024-01-01' + number::INT AS day FROM hospitals, range(366) numbers(number)
), counts AS (
    SELECT hospital_id, admission_date::DATE AS admitted_on, count(*) AS stays FROM admissions GROUP BY ALL
)
SELECT hospital_id, day,
    coalesce(sum(stays) FILTER (admitted_on = day), 0)::BIGINT AS daily_admissions,
    round(100 * coalesce(sum(stays) FILTER (day - admitted_on BETWEEN 0 AND 6), 0) / 7) / 100 AS ma_7day,
    round(100 * coalesce(sum(stays) FILTER (day - admitted_on BETWEEN 0 AND 29), 0) / 30) / 100 AS ma_30day,
    coalesce(sum(stays) FILTER (day - admitted_on = 365), 0)::BIGINT AS admissions_prior_year,
    round(10000 * (daily_admissions - admissions_prior_year) / nullif(admissions_prior_year, 0)) / 100 AS yoy_growth_pct
FROM calendar LEFT JOIN counts USING (hospital_id)
GROUP BY hospital_id, day
