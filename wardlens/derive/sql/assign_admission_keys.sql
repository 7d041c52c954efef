WITH keyed AS (
    SELECT *, 'A' || (20000 + row_number() OVER (ORDER BY admission_date NULLS LAST, admission_id)) AS new_admission_id
    FROM admissions
)
SELECT stay.admission_id, stay.new_admission_id, parent.new_admission_id AS new_previous_admission_id
FROM keyed stay LEFT JOIN keyed parent ON parent.admission_id = stay.previous_admission_id
