WITH per_region AS (
    SELECT DISTINCT r.region, c.patient_id, c.period,
        TRY_CAST(substr(c.period, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(c.period, 6, 2) AS INTEGER) - 1 AS m
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    JOIN regions r ON h.region = r.region
    WHERE c.patient_id IS NOT NULL AND length(c.period) = 7
), valid AS (
    SELECT * FROM per_region WHERE m IS NOT NULL
), flagged AS (
    SELECT region, period,
        coalesce(lag(m) OVER (PARTITION BY region, patient_id ORDER BY m) = m - 1, false) AS is_returning
    FROM valid
)
SELECT region, period, count(*) AS n_patients, count(*) FILTER (WHERE is_returning) AS n_returning
FROM flagged
GROUP BY region, period
