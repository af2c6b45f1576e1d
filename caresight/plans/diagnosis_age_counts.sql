SELECT d.diagnosis, p.age_band, count(*) AS occurrences
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
JOIN patients p ON c.patient_id = p.patient_id
GROUP BY d.diagnosis, p.age_band
