SELECT * REPLACE (
    left(phone, 20) AS phone,
    left(address, 200) AS address,
    left(city, 50) AS city,
    left(emergency_contact_name, 100) AS emergency_contact_name,
    left(emergency_contact_phone, 20) AS emergency_contact_phone,
    upper(insurance_policy_number) AS insurance_policy_number
)
FROM patients
