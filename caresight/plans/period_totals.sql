SELECT period, count(*) AS n_rows,
    CAST(sum(admissions) AS BIGINT) AS total_admissions,
    CAST(sum(stay_days) AS BIGINT) AS total_stay_days,
    CAST(sum(outpatient) AS BIGINT) AS total_outpatient,
    CAST(sum(deaths) AS BIGINT) AS total_deaths
FROM clinic_stats
GROUP BY period
ORDER BY period NULLS FIRST
