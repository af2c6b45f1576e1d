WITH months AS (
    SELECT period FROM periods WHERE period IS NOT NULL
    UNION
    SELECT period FROM clinic_stats WHERE period IS NOT NULL
)
SELECT m.period,
    m.period IN (SELECT period FROM periods WHERE period IS NOT NULL) AS listed,
    (SELECT count(*) FROM clinic_stats c WHERE c.period = m.period) AS n_rows
FROM months m
ORDER BY m.period
