WITH counted AS (
  SELECT *, TRY_CAST(day AS DATE) + INTERVAL 4 DAY AS closing FROM ward_reports
  WHERE received_at IS NOT NULL AND ward_id IS NOT NULL AND hospital IN (SELECT hospital FROM hospitals)
    AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL
), final AS (
  SELECT * FROM counted QUALIFY ROW_NUMBER() OVER (PARTITION BY hospital, day, ward_id ORDER BY received_at DESC, report_id DESC) = 1
), released AS (
  SELECT * FROM counted WHERE received_at < closing
  QUALIFY ROW_NUMBER() OVER (PARTITION BY hospital, day, ward_id ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT hospital, day,
  COALESCE((SELECT SUM(admissions) FROM released r WHERE r.hospital = c.hospital AND r.day = c.day), 0)::BIGINT AS released_admissions,
  COALESCE((SELECT SUM(admissions) FROM final f WHERE f.hospital = c.hospital AND f.day = c.day), 0)::BIGINT AS final_admissions,
  COUNT(*) FILTER (received_at >= closing) AS late_reports
FROM counted c
WHERE closing <= (SELECT MAX(received_at) FROM counted)
GROUP BY hospital, day
