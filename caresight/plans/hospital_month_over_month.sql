WITH monthly AS (
    SELECT h.hospital, c.period, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    WHERE c.period IS NOT NULL
    GROUP BY h.hospital, c.period
)
SELECT hospital, period, total_admissions,
    lag(period) OVER (PARTITION BY hospital ORDER BY period) AS previous_period,
    lag(total_admissions) OVER (PARTITION BY hospital ORDER BY period) AS previous_admissions,
    total_admissions - lag(total_admissions) OVER (PARTITION BY hospital ORDER BY period) AS change
FROM monthly
ORDER BY hospital NULLS FIRST, period NULLS FIRST
