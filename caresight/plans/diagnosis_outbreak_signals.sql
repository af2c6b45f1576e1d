WITH cells AS (
  SELECT d.diagnosis, h.region, TRY_CAST(f.period[1:4] AS BIGINT) * 12 + TRY_CAST(f.period[6:7] AS BIGINT) - 1 AS month, SUM(f.admissions) AS n
  FROM clinic_stats f
  JOIN hospitals h ON h.hospital = f.hospital
  JOIN regions r ON r.region = h.region
  JOIN diagnoses d ON d.diagnosis_id = f.diagnosis_id
  WHERE regexp_full_match(f.period, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY ALL
), runs AS (
  SELECT a.diagnosis, a.region, a.month, l.length, SUM(b.n) AS t, SUM(b.n) FILTER (b.region = a.region) AS c
  FROM cells a, range(1, 7) l(length), cells b
  WHERE b.diagnosis IS NOT DISTINCT FROM a.diagnosis AND b.month BETWEEN a.month AND a.month + l.length - 1
  GROUP BY ALL
), sums AS (
  SELECT diagnosis, region, SUM(n) AS r, SUM(SUM(n)) OVER (PARTITION BY diagnosis) AS total FROM cells GROUP BY diagnosis, region
), scores AS (
  SELECT u.*, s.r::DOUBLE * u.t / s.total AS e,
    c * ln(c / e) + CASE WHEN c < s.total THEN (s.total - c) * ln((s.total - c) / (s.total - e)) ELSE 0 END AS score
  FROM runs u JOIN sums s ON s.diagnosis IS NOT DISTINCT FROM u.diagnosis AND s.region = u.region
  WHERE u.c > 0 AND u.c * s.total > s.r * u.t
)
SELECT diagnosis, region,
  printf('%04d-%02d', month // 12, month % 12 + 1) AS first_period,
  printf('%04d-%02d', (month + length - 1) // 12, (month + length - 1) % 12 + 1) AS last_period,
  c::BIGINT AS admissions, e AS expected_admissions, score
FROM (SELECT *, MAX(score) OVER (PARTITION BY diagnosis) AS best FROM scores)
WHERE score >= best - 1e-9
QUALIFY ROW_NUMBER() OVER (PARTITION BY diagnosis ORDER BY length, month, region) = 1
