SELECT patient_id, age_band, gender FROM patients
