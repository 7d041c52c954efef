SELECT patient_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    date_of_birth,
    nullif(gender, '') AS gender,
    nullif(blood_type, '') AS blood_type,
    nullif(phone, '') AS phone,
    nullif(email, '') AS email,
    nullif(address, '') AS address,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(zip_code, '') AS zip_code,
    nullif(country, '') AS country,
    nullif(emergency_contact_name, '') AS emergency_contact_name,
    nullif(emergency_contact_phone, '') AS emergency_contact_phone,
    nullif(insurance_provider, '') AS insurance_provider,
    nullif(insurance_policy_number, '') AS insurance_policy_number,
    count(DISTINCT admission_id) AS stays,
    max(admission_date) AS last_admission_date,
    sum(total_charges)::DOUBLE AS total_charges
FROM patients LEFT JOIN admissions USING (patient_id) LEFT JOIN billing USING (admission_id)
GROUP BY ALL
