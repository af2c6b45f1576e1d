SELECT h.hospital, d.diagnosis,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    max(c.stay_days) AS max_stay_days,
    CAST(sum(c.outpatient) AS BIGINT) AS total_outpatient,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY h.hospital, d.diagnosis
ORDER BY h.hospital NULLS FIRST, d.diagnosis NULLS FIRST
