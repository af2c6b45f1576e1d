WITH counted AS (
  SELECT DISTINCT hospital, received_at FROM ward_reports
  WHERE received_at IS NOT NULL AND hospital IN (SELECT hospital FROM hospitals)
)
SELECT hospital, received_at AS silent_since, received_at + INTERVAL 72 HOUR AS alert_at,
  LEAD(received_at) OVER (PARTITION BY hospital ORDER BY received_at) AS resumed_at
FROM counted
QUALIFY COALESCE(resumed_at, (SELECT MAX(received_at) FROM counted)) >= alert_at
