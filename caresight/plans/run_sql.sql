SELECT hospital, count(*) AS n_rows, CAST(sum(admissions) AS BIGINT) AS total_admissions
FROM clinic_stats
WHERE admissions > 0
GROUP BY hospital
