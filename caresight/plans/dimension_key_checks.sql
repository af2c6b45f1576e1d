SELECT 'regions' AS table_name, count(*) AS n_rows,
    count(*) FILTER (WHERE region IS NULL) AS n_null_keys,
    count(region) - count(DISTINCT region) AS n_repeated_keys
FROM regions
UNION ALL
SELECT 'hospitals', count(*), count(*) FILTER (WHERE hospital IS NULL), count(hospital) - count(DISTINCT hospital)
FROM hospitals
UNION ALL
SELECT 'diagnoses', count(*), count(*) FILTER (WHERE diagnosis_id IS NULL), count(diagnosis_id) - count(DISTINCT diagnosis_id)
FROM diagnoses
UNION ALL
SELECT 'periods', count(*), count(*) FILTER (WHERE period IS NULL), count(period) - count(DISTINCT period)
FROM periods
UNION ALL
SELECT 'patients', count(*), count(*) FILTER (WHERE patient_id IS NULL), count(patient_id) - count(DISTINCT patient_id)
FROM patients
