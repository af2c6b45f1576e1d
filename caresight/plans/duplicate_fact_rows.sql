SELECT period, patient_id, diagnosis_id, hospital, admissions, stay_days, outpatient, deaths,
    count(*) AS n_copies
FROM clinic_stats
GROUP BY ALL
HAVING count(*) > 1
