SELECT
    (SELECT count(*) FROM periods) AS n_periods,
    (SELECT count(*) FROM clinic_stats) AS n_clinic_stats,
    (SELECT count(*) FROM patients) AS n_patients,
    (SELECT count(*) FROM diagnoses) AS n_diagnoses,
    (SELECT count(*) FROM hospitals) AS n_hospitals,
    (SELECT count(*) FROM regions) AS n_regions
