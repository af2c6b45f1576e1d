WITH per_hospital AS (
    SELECT h.region, h.hospital, CAST(sum(c.admissions) AS BIGINT) AS total_admissions
    FROM clinic_stats c
    JOIN hospitals h ON c.hospital = h.hospital
    GROUP BY h.region, h.hospital
)
SELECT region, hospital, total_admissions,
    row_number() OVER (
        PARTITION BY region ORDER BY total_admissions DESC NULLS LAST, hospital NULLS FIRST
    ) AS rank_in_region
FROM per_hospital
