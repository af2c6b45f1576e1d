SELECT diagnosis_id, code, diagnosis FROM diagnoses
