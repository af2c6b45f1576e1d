SELECT p.age_band, p.gender,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.deaths) AS DOUBLE) / NULLIF(sum(c.admissions), 0) AS mortality_rate
FROM clinic_stats c
JOIN patients p ON c.patient_id = p.patient_id
GROUP BY p.age_band, p.gender
