WITH joined AS (
    SELECT c.hospital, coalesce(c.admissions, 0) AS admissions, coalesce(c.deaths, 0) AS deaths,
        to_json([p.age_band, p.gender, d.diagnosis]) AS stratum
    FROM clinic_stats c
    SEMI JOIN hospitals h ON c.hospital = h.hospital
    JOIN patients p ON c.patient_id = p.patient_id
    JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
), rates AS (
    SELECT stratum, sum(deaths)::DOUBLE / sum(admissions) AS rate
    FROM joined GROUP BY stratum HAVING sum(admissions) > 0
)
SELECT hospital, sum(admissions)::BIGINT AS total_admissions, sum(deaths)::BIGINT AS observed_deaths,
    sum(admissions * rate) AS expected_deaths,
    sum(deaths) / nullif(sum(admissions * rate), 0) AS mortality_ratio
FROM joined JOIN rates USING (stratum)
GROUP BY hospital
