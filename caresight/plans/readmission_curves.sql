WITH counted AS (
    SELECT DISTINCT c.patient_id, d.diagnosis,
        CAST(left(c.period, 4) AS INTEGER) * 12 + CAST(right(c.period, 2) AS INTEGER) AS m
    FROM (
        SELECT * FROM clinic_stats
        WHERE patient_id IS NOT NULL AND admissions > 0 AND regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])')
    ) c JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id
), visits AS (
    SELECT patient_id, m, lead(m) OVER (PARTITION BY patient_id ORDER BY m) AS next
    FROM (SELECT DISTINCT patient_id, m FROM counted)
), intervals AS (
    SELECT diagnosis, coalesce(next, (SELECT max(m) FROM counted)) - m AS months, next IS NOT NULL AS finished
    FROM counted JOIN visits USING (patient_id, m)
), steps AS (
    SELECT s.diagnosis, s.months,
        (SELECT count(*) FROM intervals i WHERE i.diagnosis IS NOT DISTINCT FROM s.diagnosis AND i.months >= s.months) AS at_risk,
        s.readmitted
    FROM (SELECT diagnosis, months, count(*) AS readmitted FROM intervals WHERE finished GROUP BY ALL) s
)
SELECT diagnosis, CAST(months AS BIGINT) AS months, at_risk, readmitted,
    product(1 - readmitted::DOUBLE / at_risk) OVER (PARTITION BY diagnosis ORDER BY months) AS not_readmitted
FROM steps
