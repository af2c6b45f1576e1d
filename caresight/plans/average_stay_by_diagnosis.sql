SELECT d.diagnosis,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.stay_days) AS BIGINT) AS total_stay_days,
    CAST(sum(c.stay_days) // NULLIF(sum(c.admissions), 0) AS BIGINT) AS avg_stay_days
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis
