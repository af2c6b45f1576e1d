SELECT * FROM (
SELECT c.period, c.patient_id, c.diagnosis_id, c.hospital, c.admissions, c.stay_days, c.outpatient, c.deaths,
    CASE
        WHEN c.patient_id IS NULL THEN 'null_patient_id'
        WHEN c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'unknown_patient_id'
        WHEN c.diagnosis_id IS NULL THEN 'null_diagnosis_id'
        WHEN c.diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses WHERE diagnosis_id IS NOT NULL) THEN 'unknown_diagnosis_id'
        WHEN c.hospital IS NULL THEN 'null_hospital'
        WHEN c.hospital NOT IN (SELECT hospital FROM hospitals WHERE hospital IS NOT NULL) THEN 'unknown_hospital'
    END AS reason
FROM clinic_stats c
) q
WHERE reason IS NOT NULL
