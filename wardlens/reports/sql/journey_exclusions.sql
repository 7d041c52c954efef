WITH RECURSIVE stays AS (
    SELECT admission_id, previous_admission_id, condition_id IS NULL AS undiagnosed
    FROM admissions LEFT JOIN medical_conditions ON condition_id = primary_diagnosis_id
), walk AS (
    SELECT admission_id, admission_id AS top_admission_id, 1::BIGINT AS path_length,
        previous_admission_id IS NOT NULL AS dangling, undiagnosed AS cut_off
    FROM stays
    WHERE NOT EXISTS (FROM admissions parent WHERE parent.admission_id = stays.previous_admission_id)
    UNION ALL
    SELECT stays.admission_id, top_admission_id, path_length + 1, dangling, cut_off OR undiagnosed
    FROM walk JOIN stays ON stays.previous_admission_id = walk.admission_id
)
SELECT admission_id,
    CASE WHEN path_length IS NULL THEN 'cycle' WHEN dangling THEN 'missing_parent'
        WHEN cut_off THEN 'unknown_diagnosis' WHEN path_length > 10 THEN 'too_deep' END AS reason,
    path_length, top_admission_id
FROM stays LEFT JOIN walk USING (admission_id)
WHERE reason IS NOT NULL
