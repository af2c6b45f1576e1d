WITH per_pair AS (
    SELECT d.diagnosis, h.hospital, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
    JOIN hospitals h ON c.hospital = h.hospital
    GROUP BY d.diagnosis, h.hospital
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY diagnosis ORDER BY total_admissions DESC NULLS LAST, hospital NULLS FIRST) AS rn
    FROM per_pair
)
SELECT diagnosis, hospital, total_admissions
FROM ranked
WHERE rn = 1
