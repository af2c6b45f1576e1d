WITH per_band AS (
    SELECT r.region, p.age_band,
        CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
        CAST(sum(c.deaths) AS BIGINT) AS total_deaths
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    JOIN regions r ON h.region = r.region
    JOIN patients p ON c.patient_id = p.patient_id
    GROUP BY r.region, p.age_band
)
SELECT region, age_band, total_admissions, total_deaths,
    CAST(total_admissions AS DOUBLE)
        / NULLIF(CAST(sum(total_admissions) OVER (PARTITION BY region) AS DOUBLE), 0) AS admission_share
FROM per_band
