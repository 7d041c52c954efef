SELECT strftime(admission_date, '%Y-%m') AS year_month, year(admission_date) AS year, month(admission_date) AS month,
    count(DISTINCT admission_id) AS total_admissions,
    sum(total_charges)::DOUBLE AS total_revenue,
    round(100 * sum(total_charges) / count(total_charges)) / 100 AS avg_revenue_per_admission
FROM admissions JOIN billing USING (admission_id)
GROUP BY ALL
