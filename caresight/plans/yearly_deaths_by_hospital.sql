SELECT h.hospital, substr(c.period, 1, 4) AS year,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions
FROM clinic_stats c
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY h.hospital, substr(c.period, 1, 4)
ORDER BY h.hospital NULLS FIRST, year NULLS FIRST
