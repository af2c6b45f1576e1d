WITH per_region AS (
    SELECT r.region,
        CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
        CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    JOIN regions r ON h.region = r.region
    GROUP BY r.region
), rated AS (
    SELECT *, CAST(total_deaths AS DOUBLE) / NULLIF(total_admissions, 0) AS mortality_rate
    FROM per_region
)
SELECT region, total_deaths, total_admissions, mortality_rate,
    avg(mortality_rate) OVER () AS mean_mortality_rate
FROM rated
ORDER BY mortality_rate DESC NULLS LAST
