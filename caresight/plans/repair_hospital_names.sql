WITH spelt AS (
    SELECT lower(trim(hospital)) AS spelling, min(hospital) AS name
    FROM (SELECT DISTINCT hospital FROM hospitals WHERE hospital IS NOT NULL)
    GROUP BY 1 HAVING count(*) = 1
)
SELECT c.period, c.patient_id, c.diagnosis_id,
    CASE WHEN c.hospital IN (SELECT hospital FROM hospitals WHERE hospital IS NOT NULL) THEN c.hospital
        ELSE coalesce(s.name, c.hospital) END AS hospital,
    c.admissions, c.stay_days, c.outpatient, c.deaths, c.hospital AS reported_hospital
FROM clinic_stats c LEFT JOIN spelt s ON lower(trim(c.hospital)) = s.spelling
