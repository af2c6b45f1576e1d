SELECT h.hospital, p.period
FROM (SELECT DISTINCT hospital FROM hospitals) h
CROSS JOIN (SELECT DISTINCT period FROM periods) p
WHERE NOT EXISTS (
    SELECT 1 FROM clinic_stats c
    WHERE c.hospital = h.hospital AND c.period = p.period AND c.admissions IS NOT NULL
)
