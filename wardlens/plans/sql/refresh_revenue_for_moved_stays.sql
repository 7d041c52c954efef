WITH messages AS (
    FROM stay_corrections QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY intake_seq DESC) = 1
), stays AS (
    SELECT *, greatest(1, trunc(raw_los))::BIGINT AS days, admission_date + to_days(days::INT) AS planned
    FROM messages
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND raw_los IS NOT NULL
), placed AS (
    SELECT admission_id, admission_date, hospital_id, false AS is_after FROM admissions
    UNION ALL SELECT admission_id, admission_date, hospital_id, true FROM admissions ANTI JOIN stays USING (admission_id)
    UNION ALL SELECT admission_id, admission_date, hospital_id, true FROM stays
), bills AS (
    SELECT billing_id, total_charges, strftime(admission_date, '%Y-%m') AS year_month, hospital_id,
        bool_or(NOT is_after) AS was_here, bool_or(is_after) AS is_here
    FROM billing JOIN placed USING (admission_id)
    GROUP BY ALL
)
SELECT year_month, hospital_id, count(*) FILTER (was_here) AS bills_before, count(*) FILTER (is_here) AS bills_after,
    count(*) FILTER (NOT was_here) AS bills_in, count(*) FILTER (NOT is_here) AS bills_out,
    coalesce(sum(total_charges) FILTER (was_here), 0)::DOUBLE AS revenue_before,
    coalesce(sum(total_charges) FILTER (is_here), 0)::DOUBLE AS revenue_after
FROM bills
GROUP BY ALL
