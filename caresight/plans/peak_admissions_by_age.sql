WITH j AS (
    SELECT d.diagnosis, p.age_band, p.gender, c.admissions
    FROM clinic_stats c
    JOIN patients p ON c.patient_id = p.patient_id
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY diagnosis, age_band
        ORDER BY admissions DESC NULLS LAST, gender NULLS FIRST) AS rn
    FROM j
)
SELECT diagnosis, gender, admissions AS max_admissions, age_band
FROM ranked
WHERE rn = 1
ORDER BY age_band NULLS FIRST
