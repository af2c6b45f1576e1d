SELECT p.age_band, d.diagnosis, h.hospital,
    count(DISTINCT c.patient_id) AS n_patients,
    count(*) FILTER (WHERE c.admissions > 0) AS admission_rows
FROM clinic_stats c
JOIN patients p ON c.patient_id = p.patient_id
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY p.age_band, d.diagnosis, h.hospital
HAVING count(DISTINCT c.patient_id) > count(*) FILTER (WHERE c.admissions > 0)
