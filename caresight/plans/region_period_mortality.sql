SELECT r.region, c.period,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    CAST(sum(c.deaths) AS DOUBLE) / NULLIF(sum(c.admissions), 0) AS mortality_rate
FROM clinic_stats c
JOIN hospitals h ON c.hospital = h.hospital
JOIN regions r ON h.region = r.region
GROUP BY r.region, c.period
ORDER BY r.region NULLS FIRST, c.period NULLS FIRST
