WITH counts AS (
SELECT d.diagnosis, p.age_band, count(*) AS occurrences
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
JOIN patients p ON c.patient_id = p.patient_id
GROUP BY d.diagnosis, p.age_band
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY diagnosis ORDER BY occurrences DESC, age_band NULLS FIRST) AS rn
    FROM counts
)
SELECT diagnosis, age_band, occurrences
FROM ranked
WHERE rn = 1
ORDER BY occurrences
