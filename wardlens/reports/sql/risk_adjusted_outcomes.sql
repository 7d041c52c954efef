WITH stays AS (
    SELECT hospital_id,
        coalesce(readmission_within_30days = 1, false)::INT AS readmitted,
        coalesce(mortality_flag = 1, false)::INT AS died,
        avg(readmitted) OVER stratum AS readmission_chance,
        avg(died) OVER stratum AS death_chance
    FROM admissions JOIN hospitals USING (hospital_id) JOIN medical_conditions ON condition_id = primary_diagnosis_id
    WINDOW stratum AS (
        PARTITION BY category, coalesce(icu_stay_flag = 1, false), coalesce(patient_age_at_admission < 40, false),
            coalesce(patient_age_at_admission < 60, false), coalesce(patient_age_at_admission < 75, false)
    )
)
SELECT hospital_id, count(*) AS stays,
    sum(readmitted)::BIGINT AS observed_readmissions,
    fsum(readmission_chance) AS expected_readmissions,
    observed_readmissions / nullif(expected_readmissions, 0) AS readmission_ratio,
    sum(died)::BIGINT AS observed_deaths,
    fsum(death_chance) AS expected_deaths,
    observed_deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM stays
GROUP BY hospital_id
