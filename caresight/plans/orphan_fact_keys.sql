SELECT 'period' AS key_column, period AS value, count(*) AS n_rows
FROM clinic_stats
WHERE period IS NOT NULL AND period NOT IN (SELECT period FROM periods WHERE period IS NOT NULL)
GROUP BY period
UNION ALL
SELECT 'patient_id', CAST(patient_id AS VARCHAR), count(*)
FROM clinic_stats
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'diagnosis_id', CAST(diagnosis_id AS VARCHAR), count(*)
FROM clinic_stats
WHERE diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses WHERE diagnosis_id IS NOT NULL)
GROUP BY diagnosis_id
UNION ALL
SELECT 'hospital', hospital, count(*)
FROM clinic_stats
WHERE hospital IS NOT NULL AND hospital NOT IN (SELECT hospital FROM hospitals WHERE hospital IS NOT NULL)
GROUP BY hospital
