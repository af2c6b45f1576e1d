SELECT p.patient_id, p.age_band, count(DISTINCT h.hospital) AS n_hospitals
FROM clinic_stats c
JOIN patients p ON c.patient_id = p.patient_id
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY p.patient_id, p.age_band
HAVING count(DISTINCT h.hospital) >= 2
