SELECT period, patient_id, diagnosis_id, hospital, admissions, stay_days, outpatient, deaths
FROM clinic_stats
WHERE admissions > (SELECT avg(admissions) FROM clinic_stats)
