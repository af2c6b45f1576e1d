WITH above AS (
    SELECT p.patient_id, d.diagnosis, p.age_band, c.admissions
    FROM clinic_stats c
    JOIN patients p ON c.patient_id = p.patient_id
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
    WHERE c.admissions > (SELECT avg(admissions) FROM clinic_stats)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY diagnosis ORDER BY admissions DESC NULLS LAST, patient_id NULLS FIRST) AS rn
    FROM above
)
SELECT patient_id, diagnosis, age_band, admissions
FROM ranked
WHERE rn = 1
ORDER BY age_band NULLS FIRST, diagnosis NULLS FIRST
