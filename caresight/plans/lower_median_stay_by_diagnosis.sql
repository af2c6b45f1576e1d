WITH j AS (
    SELECT d.diagnosis AS k, c.stay_days
    FROM clinic_stats c
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
), ranked AS (
    SELECT k, stay_days,
        row_number() OVER (PARTITION BY k ORDER BY stay_days NULLS FIRST) AS pos,
        count(*) OVER (PARTITION BY k) AS n
    FROM j
)
SELECT k AS diagnosis,
    count(*) AS n_rows,
    max(CASE WHEN pos = (n + 1) // 2 THEN stay_days END) AS median_stay_days
FROM ranked
GROUP BY k
