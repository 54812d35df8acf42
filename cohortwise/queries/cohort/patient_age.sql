SELECT patient_id, birth_date, age FROM {{aged_patients}}
