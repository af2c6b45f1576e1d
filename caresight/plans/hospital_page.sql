WITH profile AS (
SELECT h.hospital, d.diagnosis,
    CAST(sum(c.admissions) AS BIGINT) AS total_admissions,
    max(c.stay_days) AS max_stay_days,
    CAST(sum(c.outpatient) AS BIGINT) AS total_outpatient,
    CAST(sum(c.deaths) AS BIGINT) AS total_deaths
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
JOIN hospitals h ON c.hospital = h.hospital
WHERE translate(h.hospital, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'hospital de s_o%'
GROUP BY h.hospital, d.diagnosis
), page AS (
    SELECT region AS page_region
    FROM hospitals
    WHERE translate(hospital, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'hospital de s_o%'
    ORDER BY hospital
    LIMIT 1
)
SELECT profile.*, (SELECT page_region FROM page) AS page_region
FROM profile
ORDER BY diagnosis NULLS FIRST, hospital NULLS FIRST
