SELECT h.hospital, c.period,
    count(DISTINCT c.patient_id) AS n_patients, count(*) AS n_rows
FROM clinic_stats c
JOIN hospitals h ON c.hospital = h.hospital
GROUP BY h.hospital, c.period
