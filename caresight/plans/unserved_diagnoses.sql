WITH grid AS (
    SELECT h.hospital, d.diagnosis
    FROM (SELECT DISTINCT hospital FROM hospitals) h
    CROSS JOIN (SELECT DISTINCT diagnosis FROM diagnoses) d
), served AS (
    SELECT DISTINCT c.hospital, d.diagnosis
    FROM clinic_stats c
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
    WHERE c.admissions IS NOT NULL
)
SELECT g.hospital, g.diagnosis, CAST(NULL AS BIGINT) AS admissions
FROM grid g
WHERE NOT EXISTS (
    SELECT 1 FROM served s
    WHERE s.hospital = g.hospital AND s.diagnosis IS NOT DISTINCT FROM g.diagnosis
)
ORDER BY g.hospital NULLS FIRST, g.diagnosis NULLS FIRST
