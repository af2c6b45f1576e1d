SELECT c.period, c.hospital, d.diagnosis, CAST(sum(c.deaths) AS BIGINT) AS total_deaths
FROM clinic_stats c
JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
GROUP BY c.period, c.hospital, d.diagnosis
ORDER BY c.hospital NULLS FIRST, d.diagnosis NULLS FIRST, c.period NULLS FIRST
