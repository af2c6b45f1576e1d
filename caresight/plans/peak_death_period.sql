WITH per_period AS (
    SELECT h.hospital, c.period, CAST(sum(c.deaths) AS BIGINT) AS total_deaths
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    GROUP BY h.hospital, c.period
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY hospital ORDER BY total_deaths DESC NULLS LAST, period NULLS FIRST) AS rn
    FROM per_period
)
SELECT hospital, period, total_deaths
FROM ranked
WHERE rn = 1
