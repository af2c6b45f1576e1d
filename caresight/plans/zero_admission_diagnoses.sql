SELECT c.hospital, c.diagnosis_id, d.diagnosis
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
GROUP BY c.hospital, c.diagnosis_id, d.diagnosis
HAVING sum(c.admissions) = 0
ORDER BY c.hospital NULLS FIRST
