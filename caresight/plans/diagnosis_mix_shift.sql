WITH pairs AS (
    SELECT c.hospital, d.diagnosis,
        CAST(coalesce(sum(c.admissions) FILTER (c.period LIKE '2019%'), 0) AS BIGINT) AS from_admissions,
        CAST(coalesce(sum(c.admissions) FILTER (c.period LIKE '2023%'), 0) AS BIGINT) AS to_admissions
    FROM clinic_stats c
    JOIN (SELECT hospital FROM hospitals) h ON h.hospital = c.hospital
    JOIN diagnoses d ON d.diagnosis_id = c.diagnosis_id
    WHERE c.period LIKE '2019%' OR c.period LIKE '2023%'
    GROUP BY ALL
), hospital_totals AS (
    SELECT hospital, nullif(sum(from_admissions), 0) AS before, nullif(sum(to_admissions), 0) AS after
    FROM pairs GROUP BY hospital
)
SELECT hospital, diagnosis, from_admissions, to_admissions,
    from_admissions::DOUBLE / before AS from_share,
    to_admissions::DOUBLE / after AS to_share,
    to_admissions::DOUBLE / after - from_admissions::DOUBLE / before AS share_change
FROM pairs JOIN hospital_totals USING (hospital)
