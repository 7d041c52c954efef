WITH days AS (
    SELECT admission_date::DATE AS day, count(*) AS stays
    FROM admissions
    WHERE admission_date >= TIMESTAMP '2022-12-31'
    GROUP BY ALL
)
SELECT day AS admission_date, stays AS daily_admissions,
    round(100 * sum(stays) OVER last_7 / count(*) OVER last_7) / 100 AS ma_7day,
    round(100 * sum(stays) OVER last_30 / count(*) OVER last_30) / 100 AS ma_30day,
    lag(stays, 365) OVER (ORDER BY day) AS admissions_prior_year,
    round(10000 * (stays - admissions_prior_year) / admissions_prior_year) / 100 AS yoy_growth_pct
FROM days
WINDOW last_7 AS (ORDER BY day ROWS 6 PRECEDING), last_30 AS (ORDER BY day ROWS 29 PRECEDING)
