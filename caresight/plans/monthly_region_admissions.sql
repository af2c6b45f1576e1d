SELECT c.period, h.region, avg(c.admissions) AS avg_admissions
FROM clinic_stats c
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY c.period, h.region
ORDER BY c.period NULLS FIRST, avg_admissions NULLS FIRST, h.region NULLS FIRST
