WITH costs AS (
    SELECT coalesce(sum(total_charges), 0) AS cost
    FROM admissions LEFT JOIN billing USING (admission_id)
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), ranked AS (
    SELECT cost, (row_number() OVER (ORDER BY cost DESC) - 1) * 100 // count(*) OVER () + 1 AS cost_percentile
    FROM costs
)
SELECT cost_percentile, count(*) AS num_patients,
    sum(cost)::DOUBLE AS total_cost, min(cost)::DOUBLE AS min_cost, max(cost)::DOUBLE AS max_cost,
    100 * sum(sum(cost)) OVER (ORDER BY cost_percentile) / nullif(sum(sum(cost)) OVER (), 0) AS cumulative_share_pct
FROM ranked
GROUP BY cost_percentile
