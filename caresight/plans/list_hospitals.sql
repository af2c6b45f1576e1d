SELECT hospital, region FROM hospitals ORDER BY hospital NULLS FIRST
