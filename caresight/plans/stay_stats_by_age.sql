WITH j AS (
    SELECT p.age_band AS k, c.stay_days
    FROM clinic_stats c
    JOIN patients p ON c.patient_id = p.patient_id
    WHERE p.age_band IS NOT NULL
), ranked AS (
    SELECT k, stay_days,
        row_number() OVER (PARTITION BY k ORDER BY stay_days NULLS FIRST) AS pos,
        count(*) OVER (PARTITION BY k) AS n
    FROM j
)
SELECT k AS age_band,
    avg(stay_days) AS mean_stay_days,
    max(CASE WHEN pos = (n + 1) // 2 THEN stay_days END) AS median_stay_days,
    stddev_pop(stay_days) * sqrt(CAST(count(stay_days) AS DOUBLE) / count(*)) AS stddev_stay_days
FROM ranked
GROUP BY k
