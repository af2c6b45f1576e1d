WITH per_hospital AS (
    SELECT h.hospital, h.region,
        CAST(sum(c.deaths) AS BIGINT) AS total_deaths,
        CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    GROUP BY h.hospital, h.region
), rated AS (
    SELECT *, CAST(total_deaths AS DOUBLE) / NULLIF(total_admissions, 0) AS mortality_rate
    FROM per_hospital
)
SELECT hospital, region, total_deaths, total_admissions, mortality_rate,
    avg(mortality_rate) OVER (PARTITION BY region) AS region_mean_rate
FROM rated
