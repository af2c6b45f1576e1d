WITH grid AS (
    SELECT h.hospital, p.period,
        EXISTS (SELECT 1 FROM clinic_stats c WHERE c.hospital = h.hospital AND c.period = p.period) AS reported
    FROM (SELECT DISTINCT hospital FROM hospitals WHERE hospital IS NOT NULL) h
    CROSS JOIN (SELECT DISTINCT period FROM periods WHERE period IS NOT NULL) p
), missing AS (
    SELECT hospital,
        CASE WHEN length(period) = 7
            THEN TRY_CAST(substr(period, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(period, 6, 2) AS INTEGER) - 1
        END AS m
    FROM grid
    WHERE NOT reported
), runs AS (
    SELECT hospital, max(run) AS longest_gap
    FROM (
        SELECT hospital, island, count(*) AS run
        FROM (
            SELECT hospital, m - row_number() OVER (PARTITION BY hospital ORDER BY m) AS island
            FROM missing
            WHERE m IS NOT NULL
        )
        GROUP BY hospital, island
    )
    GROUP BY hospital
)
SELECT g.hospital,
    count(*) AS n_listed_periods,
    count(*) FILTER (WHERE g.reported) AS n_reported_periods,
    CAST(count(*) FILTER (WHERE g.reported) AS DOUBLE) / NULLIF(count(*), 0) AS completeness,
    CAST(coalesce(max(r.longest_gap), 0) AS BIGINT) AS longest_gap
FROM grid g
LEFT JOIN runs r ON g.hospital = r.hospital
GROUP BY g.hospital
