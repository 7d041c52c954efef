WITH RECURSIVE given AS (
    FROM (
        SELECT admission_id, 'procedure:' || procedure_id AS treatment FROM patient_procedures
        UNION SELECT admission_id, 'medication:' || medication_id FROM patient_medications
    ) SEMI JOIN admissions USING (admission_id)
    WHERE treatment IS NOT NULL
), held AS (
    SELECT admission_id, []::VARCHAR[] AS members FROM admissions
    UNION ALL
    SELECT admission_id, list_append(members, treatment)
    FROM held JOIN given USING (admission_id)
    WHERE treatment > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, treatment) >= (SELECT greatest(10, count(*) / 10000) FROM admissions)
)
SELECT array_to_string(members, ';') AS treatments, len(members) AS num_treatments, count(*) AS num_stays,
    count(*) FILTER (readmission_within_30days = 1) AS readmissions_30day,
    round(10000 * count(*) FILTER (readmission_within_30days = 1) / count(*)) / 100 AS readmission_rate,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los
FROM held JOIN admissions USING (admission_id)
WHERE len(members) > 0
GROUP BY members
