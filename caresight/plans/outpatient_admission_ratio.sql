SELECT d.diagnosis, p.age_band,
    count(c.outpatient) AS outpatient_rows,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(count(c.outpatient) // NULLIF(sum(c.admissions), 0) AS BIGINT) AS ratio
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
JOIN patients p ON c.patient_id = p.patient_id
GROUP BY d.diagnosis, p.age_band
ORDER BY p.age_band NULLS FIRST, outpatient_rows NULLS FIRST, total_admissions DESC NULLS LAST
