WITH flagged AS (
    SELECT c.*,
        c.period IN (SELECT period FROM periods WHERE period IS NOT NULL) AS period_listed,
        c.patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS patient_listed,
        c.diagnosis_id IN (SELECT diagnosis_id FROM diagnoses WHERE diagnosis_id IS NOT NULL) AS diagnosis_listed,
        c.hospital IN (SELECT hospital FROM hospitals WHERE hospital IS NOT NULL) AS hospital_listed
    FROM clinic_stats c
)
SELECT 'null_period' AS check_name, count(*) FILTER (WHERE period IS NULL) AS n_rows FROM flagged
UNION ALL SELECT 'null_patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM flagged
UNION ALL SELECT 'null_diagnosis_id', count(*) FILTER (WHERE diagnosis_id IS NULL) FROM flagged
UNION ALL SELECT 'null_hospital', count(*) FILTER (WHERE hospital IS NULL) FROM flagged
UNION ALL SELECT 'unknown_period', count(*) FILTER (WHERE period IS NOT NULL AND NOT period_listed) FROM flagged
UNION ALL SELECT 'unknown_patient_id', count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT patient_listed) FROM flagged
UNION ALL SELECT 'unknown_diagnosis_id', count(*) FILTER (WHERE diagnosis_id IS NOT NULL AND NOT diagnosis_listed) FROM flagged
UNION ALL SELECT 'unknown_hospital', count(*) FILTER (WHERE hospital IS NOT NULL AND NOT hospital_listed) FROM flagged
UNION ALL SELECT 'null_measure', count(*) FILTER (
    WHERE admissions IS NULL OR stay_days IS NULL OR outpatient IS NULL OR deaths IS NULL) FROM flagged
UNION ALL SELECT 'repeated_row',
    (SELECT count(*) FROM clinic_stats) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clinic_stats))
