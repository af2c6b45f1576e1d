WITH per_period AS (
    SELECT r.region, c.period, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    JOIN regions r ON h.region = r.region
    GROUP BY r.region, c.period
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region ORDER BY total_admissions DESC NULLS LAST, period NULLS FIRST) AS rn
    FROM per_period
)
SELECT region, period, total_admissions
FROM ranked
WHERE rn = 1
