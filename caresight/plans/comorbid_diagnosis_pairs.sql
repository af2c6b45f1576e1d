WITH has AS (
    SELECT DISTINCT c.patient_id, d.diagnosis
    FROM clinic_stats c JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
    WHERE c.patient_id IS NOT NULL AND d.diagnosis IS NOT NULL
), single AS (
    SELECT diagnosis, count(*) AS n FROM has GROUP BY diagnosis
), paired AS (
    SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b, count(*) AS n_patients
    FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.diagnosis < b.diagnosis
    GROUP BY ALL
)
SELECT diagnosis_a, diagnosis_b, n_patients, x.n AS n_patients_a, y.n AS n_patients_b,
    n_patients::DOUBLE * (SELECT count(DISTINCT patient_id) FROM has) / (x.n::DOUBLE * y.n) AS lift
FROM paired
JOIN single x ON x.diagnosis = diagnosis_a
JOIN single y ON y.diagnosis = diagnosis_b
