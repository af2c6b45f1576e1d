SELECT h.hospital, h.region, count(*) AS n_rows,
    count(DISTINCT c.patient_id) AS n_patients,
    count(DISTINCT c.diagnosis_id) AS n_diagnosis_ids,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.stay_days) AS BIGINT) AS total_stay_days,
    CAST(sum(c.outpatient) AS BIGINT) AS total_outpatient,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
    CAST(sum(c.deaths) AS DOUBLE) / NULLIF(sum(c.admissions), 0) AS mortality_rate,
    CAST(sum(c.stay_days) // NULLIF(sum(c.admissions), 0) AS BIGINT) AS avg_stay_days
FROM clinic_stats c
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY h.hospital, h.region
