WITH per_pair AS (
    SELECT r.region, d.diagnosis, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    JOIN regions r ON h.region = r.region
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
    GROUP BY r.region, d.diagnosis
)
SELECT region, diagnosis, total_admissions,
    CAST(total_admissions AS DOUBLE)
        / NULLIF(CAST(sum(total_admissions) OVER (PARTITION BY region) AS DOUBLE), 0) AS share
FROM per_pair
