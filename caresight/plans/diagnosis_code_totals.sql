SELECT d.diagnosis_id, d.code, d.diagnosis, count(*) AS n_rows,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.stay_days) AS BIGINT) AS total_stay_days,
    CAST(sum(c.outpatient) AS BIGINT) AS total_outpatient,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis_id, d.code, d.diagnosis
