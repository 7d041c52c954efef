WITH stays AS (
    SELECT EXISTS (FROM hospitals WHERE hospital_id = stay.hospital_id) AS housed,
        EXISTS (FROM billing WHERE admission_id = stay.admission_id) AS billed,
        condition_id IS NOT NULL AS diagnosed,
        count(condition_id) OVER (PARTITION BY condition_name, category) >= 10 AS common
    FROM admissions stay LEFT JOIN medical_conditions ON condition_id = primary_diagnosis_id
)
SELECT 'hospital_kpis' AS extract_name, count(*) AS total_stays, count(*) FILTER (housed) AS reported_stays,
    count(*) FILTER (NOT housed) AS unmatched_stays, 0::BIGINT AS below_floor_stays
FROM stays
UNION ALL
SELECT 'readmission_by_diagnosis', count(*), count(*) FILTER (diagnosed AND common), count(*) FILTER (NOT diagnosed),
    count(*) FILTER (diagnosed AND NOT common)
FROM stays
UNION ALL
SELECT 'monthly_revenue', count(*), count(*) FILTER (billed), count(*) FILTER (NOT billed), 0 FROM stays
