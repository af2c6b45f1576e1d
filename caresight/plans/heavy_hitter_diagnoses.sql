SELECT diagnosis_id, count(*) AS approx_rows
FROM clinic_stats
WHERE diagnosis_id IS NOT NULL
GROUP BY diagnosis_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clinic_stats)
