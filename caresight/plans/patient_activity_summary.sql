SELECT p.patient_id, p.age_band, p.gender, count(*) AS n_rows,
    count(DISTINCT c.hospital) AS n_hospitals,
    count(DISTINCT c.period) AS n_periods,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.stay_days) AS BIGINT) AS total_stay_days,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths
FROM clinic_stats c
JOIN patients p ON c.patient_id = p.patient_id
GROUP BY p.patient_id, p.age_band, p.gender
