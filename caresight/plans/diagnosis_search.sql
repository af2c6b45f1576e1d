SELECT diagnosis_id, code, diagnosis
FROM diagnoses
WHERE translate(diagnosis, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'pneumonia%'
