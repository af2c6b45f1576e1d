SELECT r.region,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.outpatient) AS BIGINT) AS total_outpatient,
    CAST(sum(c.stay_days) AS BIGINT) AS total_stay_days
FROM clinic_stats c
JOIN hospitals h ON c.hospital = h.hospital
JOIN regions r ON h.region = r.region
GROUP BY r.region
ORDER BY total_deaths DESC NULLS LAST, total_admissions NULLS FIRST, total_outpatient NULLS FIRST, total_stay_days NULLS FIRST
