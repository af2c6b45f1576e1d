WITH monthly AS (
    SELECT h.hospital, c.period, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    GROUP BY h.hospital, c.period
), scored AS (
    SELECT hospital, period, total_admissions,
        avg(total_admissions) OVER (PARTITION BY hospital) AS mean_admissions,
        stddev_pop(total_admissions) OVER (PARTITION BY hospital) AS stddev_admissions
    FROM monthly
    WHERE period IS NOT NULL AND total_admissions IS NOT NULL
)
SELECT hospital, period, total_admissions, mean_admissions, stddev_admissions,
    (total_admissions - mean_admissions) / NULLIF(stddev_admissions, 0) AS z_score
FROM scored
WHERE abs((total_admissions - mean_admissions) / NULLIF(stddev_admissions, 0)) > 3.0
ORDER BY hospital NULLS FIRST, period NULLS FIRST
