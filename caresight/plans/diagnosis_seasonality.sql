WITH monthly AS (
    SELECT d.diagnosis, c.period, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
    WHERE length(c.period) = 7
    GROUP BY d.diagnosis, c.period
)
SELECT diagnosis, substr(period, 6, 2) AS month,
    avg(total_admissions) AS mean_admissions,
    count(total_admissions) AS n_periods
FROM monthly
GROUP BY diagnosis, substr(period, 6, 2)
