SELECT patient_id, full_name, gender, birth_date, city, state, deceased,
       floor((DATE '2026-08-18' - birth_date) / 365)::BIGINT AS age
FROM patients
